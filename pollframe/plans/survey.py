"""The Survey handle: current responses, the edited catalog and the conventions, together.

Building a Survey runs the only eager step of the engine: the catalog (one row per question) is
inferred from the answers and collected, because it decides which columns every later job reads.
All other methods return lazy DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession

from pollframe.config import DEFAULT_CONFIG, SurveyConfig
from pollframe.operators.catalog import Catalog, override_catalog, question_catalog
from pollframe.operators.responses import current_responses
from pollframe.plans.storage import fingerprint, materialized, output_path
from pollframe.sources.tables import read_table, table_path


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current responses of ``folder``, written once per version of its responses files."""
    path = table_path(folder, "responses")
    target = output_path(spark, "current", fingerprint(spark, [path]))
    return materialized(lambda: current_responses(read_table(spark, folder, "responses")), spark, target)


@dataclass(frozen=True)
class Survey:
    current: DataFrame
    catalog: Catalog
    headers: DataFrame
    config: SurveyConfig = DEFAULT_CONFIG
    inferred: DataFrame | None = None
    edited: DataFrame | None = None
    rejected_edits: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.current.sparkSession

    @classmethod
    def build(
        cls,
        current: DataFrame,
        headers: DataFrame,
        edits: DataFrame | None = None,
        config: SurveyConfig = DEFAULT_CONFIG,
    ) -> "Survey":
        """Infer the catalog over ``current``, apply ``edits`` and collect the result."""
        inferred = question_catalog(current, headers, config)
        edited, rejected = inferred, None
        if edits is not None:
            edited, rejected = override_catalog(inferred, edits)
        catalog = Catalog.from_df(edited)
        return cls(current, catalog, headers, config, inferred, edited, rejected)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        config: SurveyConfig = DEFAULT_CONFIG,
        edits: bool = True,
        materialize: bool = False,
    ) -> "Survey":
        """A Survey over the tables of ``folder``: responses, question_headers, catalog_edits.

        With ``materialize``, the current state and the edited catalog are written once per
        version of the input files and the conventions under ``spark.checkpoint.dir`` and read back by later runs,
        so many analyses over the same inputs deduplicate and profile the responses only once.
        """
        headers = read_table(spark, folder, "question_headers")
        edit_rows = read_table(spark, folder, "catalog_edits") if edits else None
        if not materialize:
            current = current_responses(read_table(spark, folder, "responses"))
            return cls.build(current, headers, edit_rows, config)
        current = current_state(spark, folder)
        names = ["responses", "question_headers"] + (["catalog_edits"] if edits else [])
        tag = fingerprint(spark, [table_path(folder, n) for n in names])
        base = output_path(spark, "survey", tag, sha1(repr(config).encode()).hexdigest()[:12])
        built = {}

        def catalog():
            built["survey"] = cls.build(current, headers, edit_rows, config)
            return built["survey"].catalog_df()

        edited = materialized(catalog, spark, f"{base}/catalog" + ("" if edits else "_inferred"), partitions=1)
        if "survey" in built:
            return built["survey"]
        return cls(current, Catalog.from_df(edited), headers, config, None, edited, None)

    def catalog_df(self) -> DataFrame:
        return self.catalog.to_df(self.spark)

    def with_current(self, current: DataFrame) -> "Survey":
        """The same catalog over other respondents (catalog and flags are not re-inferred)."""
        return Survey(current, self.catalog, self.headers, self.config, self.inferred, self.edited, self.rejected_edits)
