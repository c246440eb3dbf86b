"""Models over Gold: SLA-breach probability, resolution-time regression, workload clusters.

Features are only what is known when a work period opens: priority, issue
type, assignee, project and the UTC weekday and hour of creation.  The
pipelines (indexing, one-hot encoding, assembly, estimator) are Spark ML, so
fitting and scoring are distributed; the fitted pipeline is saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaclock.plans.sinks import write_parquet
from slaclock.session import run_dir

CATEGORICAL = ["priority", "issue_type", "assignee_id", "project"]
MISSING = "<missing>"
OUTPUT = ["id", "assignee_id", "created_at", "priority"]


def opening_features(df: DataFrame) -> DataFrame:
    """Add the model inputs: categorical texts with nulls marked, UTC weekday and hour of creation."""
    out = df
    for c in CATEGORICAL:
        # prefixed so that an empty text is still a usable category name
        out = out.withColumn(f"_f_{c}", F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(MISSING)))
    um = F.unix_micros("created_at")
    day = F.floor(um / F.lit(86_400_000_000))
    return (out.withColumn("_f_weekday", F.pmod(day - F.lit(4), F.lit(7)).cast("double"))
               .withColumn("_f_hour", F.floor(F.pmod(um, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("double")))


def _encoders() -> list:
    stages = [StringIndexer(inputCols=[f"_f_{c}" for c in CATEGORICAL],
                            outputCols=[f"_i_{c}" for c in CATEGORICAL], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"_i_{c}" for c in CATEGORICAL] + ["_f_weekday", "_f_hour"],
                                outputCols=[f"_o_{c}" for c in CATEGORICAL] + ["_o_weekday", "_o_hour"],
                                handleInvalid="keep", dropLast=False))
    stages.append(VectorAssembler(inputCols=[f"_o_{c}" for c in CATEGORICAL] + ["_o_weekday", "_o_hour"],
                                  outputCol="features"))
    return stages


def is_holdout(id_col="id"):
    """Rows held out from training: issue ids ending in '7'."""
    return F.col(id_col).endswith("7")


def model_rows(gold: DataFrame) -> DataFrame:
    """Inputs, features and outcomes of the Gold rows (with their issue's ``project``) that have an id and a creation time."""
    rows = opening_features(gold.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()))
    return rows.select(*OUTPUT, "resolution_hours", "sla_met", *[c for c in rows.columns if c.startswith("_f_")])


def fit_breach_classifier(train: DataFrame) -> PipelineModel:
    labelled = train.withColumn("label", (~F.col("sla_met")).cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=_encoders() + [lr]).fit(labelled)


def breach_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("breach_probability", vector_to_array("probability")[1])


class CellMedianRegressor:
    """Predicts resolution hours as the median of the training rows sharing some opening attributes.

    The mean absolute error is minimised by a conditional median, so the model
    is a table of exact medians per cell (priority plus the chosen attributes),
    backing off to the priority median, then the overall median, where a cell
    holds fewer than ``min_rows`` training rows.  The cell definition and
    ``min_rows`` are chosen by validation on the training rows whose id ends
    in ``validation_suffix``.  Medians are exact distributed aggregates.
    """

    CANDIDATES = [["_f_weekday"], ["_f_window"], ["_f_weekday", "_f_window"], ["_f_issue_type"],
                  ["_f_assignee_id"]]
    MIN_ROWS = [20, 50, 100]

    def __init__(self, validation_suffix: str = "3"):
        self.validation_suffix = validation_suffix
        self.cells: list[str] = []
        self.min_rows = 0
        self.tables: dict[str, DataFrame] = {}

    @staticmethod
    def prepare(rows: DataFrame) -> DataFrame:
        """Add the window position of creation: before, morning, afternoon, after hours."""
        h = F.col("_f_hour")
        return rows.withColumn("_f_window", F.when(h < 8, 0).when(h < 12, 1).when(h < 18, 2).otherwise(3))

    @staticmethod
    def _tables(train: DataFrame, cells: list[str]) -> dict[str, DataFrame]:
        y = F.col("resolution_hours")
        out = {"overall": train.agg(F.median(y).alias("_m_all")),
               "priority": train.groupBy("_f_priority").agg(F.median(y).alias("_m_p"))}
        if cells:
            out["cell"] = train.groupBy("_f_priority", *cells).agg(F.median(y).alias("_m_c"),
                                                                 F.count(F.lit(1)).alias("_n_c"))
        return out

    @staticmethod
    def _joined(rows: DataFrame, tables: dict[str, DataFrame], cells: list[str]):
        overall = tables["overall"].first()["_m_all"]
        out = rows.join(tables["priority"], on="_f_priority", how="left")
        fallback = F.coalesce(F.col("_m_p"), F.lit(overall))
        if cells:
            out = out.join(tables["cell"], on=["_f_priority", *cells], how="left")
        return out, fallback

    @classmethod
    def _apply(cls, rows: DataFrame, tables: dict[str, DataFrame], cells: list[str], min_rows: int) -> DataFrame:
        out, pred = cls._joined(rows, tables, cells)
        if cells:
            pred = F.when(F.col("_n_c") >= min_rows, F.col("_m_c")).otherwise(pred)
        return out.withColumn("predicted_hours", F.greatest(pred, F.lit(0.0)))

    def fit(self, train: DataFrame) -> "CellMedianRegressor":
        train = self.prepare(train)
        is_val = F.col("id").endswith(self.validation_suffix)
        fit_part, val_part = train.where(~is_val), train.where(is_val)
        y = F.col("resolution_hours")
        base_tables = self._tables(fit_part, [])
        joined, fallback = self._joined(val_part, base_tables, [])
        base = joined.agg(F.avg(F.abs(fallback - y))).first()[0]
        best = None if base is None else (base, [], 0)
        for cells in self.CANDIDATES:
            joined, fallback = self._joined(val_part, self._tables(fit_part, cells), cells)
            # one pass scores every minimum cell size
            maes = joined.agg(*[F.avg(F.abs(F.when(F.col("_n_c") >= m, F.col("_m_c")).otherwise(fallback) - y))
                                .alias(f"m{m}") for m in self.MIN_ROWS]).first()
            for m in self.MIN_ROWS:
                mae = maes[f"m{m}"]
                if mae is not None and best is not None and mae < best[0]:
                    best = (mae, cells, m)
        _, self.cells, self.min_rows = best if best else (None, [], 0)
        self.tables = {k: v.cache() for k, v in self._tables(train, self.cells).items()}
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        return self._apply(self.prepare(rows), self.tables, self.cells, self.min_rows)

    def save(self, path: str) -> None:
        import json
        for name, table in self.tables.items():
            table.write.mode("overwrite").parquet(f"{path}/{name}")
        spec = json.dumps({"cells": self.cells, "min_rows": self.min_rows})
        self.tables["overall"].sparkSession.createDataFrame([(spec,)], "spec string").write.mode(
            "overwrite").json(f"{path}/spec")


def analyst_profiles(gold: DataFrame) -> DataFrame:
    """Per analyst: volume, mean hours, compliance and priority mix of their Gold rows."""
    rows = gold.where(F.col("assignee_id").isNotNull())
    n = F.count(F.lit(1))

    def share(p):
        cond = F.col("priority") == F.lit(p) if p else ~F.coalesce(F.col("priority").isin("High", "Medium", "Low"),
                                                                    F.lit(False))
        return (F.count(F.when(cond, 1)) / n).alias(f"{(p or 'other').lower()}_share")

    return rows.groupBy("assignee_id").agg(
        n.alias("rows"), F.avg("resolution_hours").alias("avg_hours"),
        (F.count(F.when(F.col("sla_met"), 1)) / n).alias("compliance"),
        share("High"), share("Medium"), share("Low"), share(None))


def workload_clusters(gold: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means over standardized analyst profiles (log volume, mean hours, compliance, priority mix)."""
    # Stored, because every pass of the fit and the result read it: one row per analyst instead of all of Gold.
    prof = write_parquet(analyst_profiles(gold).withColumn("log_rows", F.log1p("rows")), run_dir(gold.sparkSession, "analyst_profiles"))
    cols = ["log_rows", "avg_hours", "compliance", "high_share", "medium_share", "low_share", "other_share"]
    assembler = VectorAssembler(inputCols=cols, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, km]).fit(prof)
    out = model.transform(prof)
    return out.select("assignee_id", F.col("cluster").cast("int"), "rows", F.round("avg_hours", 2).alias("avg_hours"),
                      F.round(F.col("compliance") * 100, 2).alias("compliance_pct"),
                      *[F.round(c, 4).alias(c) for c in ("high_share", "medium_share", "low_share", "other_share")])
