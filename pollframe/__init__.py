"""pollframe: questionnaire analytics as Spark DataFrame jobs.

A questionnaire export is a wide table with one row per submission version and one string column
per question. pollframe turns it into the current responses, infers a question catalog, checks
response quality and computes toplines, crosstabs, segment comparisons, option co-occurrence,
correlations, driver rankings, word frequencies and keyword-coded themes, in batch or as streams.
"""

from pollframe.config import DEFAULT_CONFIG, SurveyConfig
from pollframe.plans.survey import Survey

__all__ = ["DEFAULT_CONFIG", "Survey", "SurveyConfig"]
