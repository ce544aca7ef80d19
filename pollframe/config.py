"""Settings that define the questionnaire's conventions.

Every default below is the convention of the Russian-language questionnaires this engine was
built for. Users with other questionnaires override fields with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of the response table that are not questions.
META_COLUMNS = ("response_id", "respondent_key", "collector", "submitted_at", "received_at")

# The seven question types.
QUESTION_TYPES = (
    "single_choice",
    "multiple_choice",
    "rating",
    "open_text",
    "other_text",
    "numeric",
    "ignore",
)
CHOICE_TYPES = ("single_choice", "multiple_choice")
NUMERIC_TYPES = ("rating", "numeric")
TEXT_TYPES = ("open_text", "other_text")

# Questionnaire blocks, keyed by the prefix of the question number (1.x is block 1, ...).
DEFAULT_BLOCK_NAMES = {
    "1": "Профиль",
    "2": "Макросы и заготовки",
    "3": "Переменные",
    "4": "Обучение и поддержка",
    "5": "Процесс разработки",
    "6": "Техническое состояние",
    "7": "Визуализация",
    "8": "Конфигуратор систем",
    "9": "Командная работа",
    "10": "Общие комментарии",
}

# Blocks whose choice questions are segments, and blocks whose ratings are outcomes.
DEFAULT_SEGMENT_BLOCKS = ("Профиль",)
DEFAULT_OUTCOME_BLOCKS = ("Макросы и заготовки", "Техническое состояние", "Конфигуратор систем")

# Header words that mark an "other, please specify" question.
DEFAULT_OTHER_MARKERS = ("другое", "другие")

# Whole answers that carry no content, compared after trimming and lower-casing.
DEFAULT_JUNK_ANSWERS = ("-", "--", "нет", "нету", "не", "н/д", "na", "n/a", "test", "тест")

# Stop words left out of word frequencies; the last five are generic words of the surveyed domain.
DEFAULT_STOP_WORDS = (
    "это", "как", "что", "для", "или", "при", "над", "под", "без", "уже", "ещё", "еще",
    "было", "есть", "нет", "очень", "нужно", "надо", "можно", "чтобы", "если", "так",
    "все", "всё", "она", "они", "его", "мне", "нам", "вам", "более", "менее",
    "проект", "проекта", "проектов", "работы", "работать",
)

# Cell texts that CSV readers take as missing values.
DEFAULT_NA_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Fixed leading header fields of an uploaded export, before the question headers.
DEFAULT_EXPORT_LEAD_HEADERS = ("ID ответа", "Ключ респондента", "Дата отправки")

# Sheet that holds the responses in an exported workbook.
DEFAULT_RESPONSES_SHEET = "Ответы"


@dataclass(frozen=True)
class SurveyConfig:
    """Conventions and thresholds used across the engine."""

    block_names: dict = field(default_factory=lambda: dict(DEFAULT_BLOCK_NAMES))
    segment_blocks: tuple = DEFAULT_SEGMENT_BLOCKS
    outcome_blocks: tuple = DEFAULT_OUTCOME_BLOCKS
    other_markers: tuple = DEFAULT_OTHER_MARKERS
    junk_answers: tuple = DEFAULT_JUNK_ANSWERS
    stop_words: tuple = DEFAULT_STOP_WORDS
    na_tokens: tuple = DEFAULT_NA_TOKENS
    export_lead_headers: tuple = DEFAULT_EXPORT_LEAD_HEADERS
    responses_sheet: str = DEFAULT_RESPONSES_SHEET
    untitled_name: str = "Без названия"
    no_block_name: str = "Без блока"
    unknown_block_format: str = "Блок {}"
    no_theme_name: str = "Без темы"
    # Type inference thresholds.
    multi_share: float = 0.12
    numeric_share: float = 0.75
    rating_max_distinct: int = 7
    rating_min_value: float = 0.0
    rating_max_value: float = 10.0
    single_max_distinct: int = 18
    single_max_ratio: float = 0.35
    open_min_mean_length: float = 35.0
    open_min_ratio: float = 0.45
    # Quality checks.
    sparse_share: float = 0.5
    straightline_min_ratings: int = 5
    # Drivers and text.
    driver_min_pairs: int = 10
    word_min_length: int = 4
    top_words: int = 100
    default_codebook: str = "improve"
    segment_matrix_ratings: int = 12
    cooccurrence_options: int = 20
    junk_max_symbol_length: int = 8


DEFAULT_CONFIG = SurveyConfig()
