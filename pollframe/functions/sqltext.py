"""DuckDB SQL fragments that state the cleaning and parsing rules, for reference queries.

They restate, in SQL over the same tables, what the column expressions of this package compute,
so reference SQL of a job can be written beside it and compared with it. Entity decoding covers
the named references that occur in exports (&quot; &nbsp; &lt; &gt; &amp;), with &amp; last so a
text is decoded once.
"""

from __future__ import annotations

QUESTION_COLUMNS = [f"q{i:02d}" for i in range(1, 37)]
QUESTION_LIST = ", ".join(QUESTION_COLUMNS)

# Unicode whitespace as Python's str.isspace sees it, as an RE2 class.
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_decode(x: str) -> str:
    return (
        f"replace(replace(replace(replace(replace({x}, '&quot;', '\"'), '&nbsp;', chr(160)), "
        f"'&lt;', '<'), '&gt;', '>'), '&amp;', '&')"
    )


def sql_clean(x: str) -> str:
    untagged = f"regexp_replace({sql_decode(x)}, '<[^>]+>', ' ', 'g')"
    return f"nullif(trim(regexp_replace({untagged}, '{WS}+', ' ', 'g')), '')"


def sql_num(x: str) -> str:
    text = f"replace({x}, ',', '.')"
    digits = (
        f"regexp_extract({text}, '^{WS}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WS}*$', 1)"
    )
    value = f"TRY_CAST(nullif({digits}, '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def sql_round(x: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


def sql_mean(x: str) -> str:
    """The mean as the exact decimal sum, converted once to a double, over the count."""
    exact = f"CAST(sum(TRY_CAST({x} AS DECIMAL(38,12))) AS DOUBLE) / count({x})"
    return f"(CASE WHEN max(abs({x})) * count({x}) < 1e24 THEN {exact} ELSE avg({x}) END)"


def sql_junk(x: str) -> str:
    t = f"lower(trim(regexp_replace(coalesce({x}, ''), '^{WS}+|{WS}+$', '', 'g')))"
    tokens = "'-', '--', 'нет', 'нету', 'не', 'н/д', 'na', 'n/a', 'test', 'тест'"
    return (
        f"({t} IN ({tokens}) OR (length({t}) <= 8 AND regexp_full_match({t}, '[^\\pL\\p{{Nl}}\\p{{No}}]+')) "
        f"OR length({t}) <= 1)"
    )


# The current state: the latest received version of every response_id.
CURRENT_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) AS rn
    FROM responses)
  WHERE rn = 1)"""

# Non-NULL cells of the current state.
CELLS_CTE = CURRENT_CTE + """,
cells AS (
  SELECT response_id, question_id, raw
  FROM (UNPIVOT (SELECT response_id, """ + QUESTION_LIST + """ FROM cur)
        ON """ + QUESTION_LIST + """ INTO NAME question_id VALUE raw))"""
