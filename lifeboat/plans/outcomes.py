"""Jobs that join served requests with the passengers they were about.

Both read the raw table that holds the manifest and all arrived files (see ``lifeboat.plans.retraining``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.functions import columns as C
from lifeboat.functions import recipe as R
from lifeboat.operators import metrics as MX
from lifeboat.operators.as_of import in_force
from lifeboat.operators.current import current_records, record_history
from lifeboat.plans.retraining import landed_passengers
from lifeboat.plans.serving import HEALTH_CHECK_ID, VERSION, scoring_log
from lifeboat.session import job_folder, stored
from lifeboat.sources.tables import write_table

OUTCOME_COLUMNS = ["request_id", R.ID, "requested_at", R.LABEL]


def build_outcome_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows from requests whose outcome is known, with each passenger's features as they stood at the request.

    Records that landed after a request don't reach it. A request whose passenger had no record by then, or whose latest rows
    disagreed, goes to ``outcome_requests_without_record``. Health checks are left out.
    """
    history = record_history(landed_passengers(spark, data_dir))
    # The recipe's own label is the record's; a training row takes the outcome from the log.
    features = stored(R.build_features(history, keep=["loaded_at", "agree"]).drop(R.LABEL), "record-history")
    requests = scoring_log(spark, data_dir).where(F.col("label").isNotNull() & (F.col(R.ID) != HEALTH_CHECK_ID)).select(*OUTCOME_COLUMNS)
    joined = stored(in_force(requests, features, [R.ID], "requested_at", "loaded_at", "loaded_at", "record").select(
        *OUTCOME_COLUMNS, F.when(F.col("record.agree"), F.col("record")).alias("record")), "request-records")
    write_table(joined.where("record is null").select(*OUTCOME_COLUMNS), job_folder(spark, "tables", "outcome_requests_without_record"))
    return write_table(joined.where("record is not null").select(
        *OUTCOME_COLUMNS, "record.loaded_at", *[f"record.{c}" for c in R.FEATURE_COLUMNS]), job_folder(spark, "tables", "outcome_training_set"))


def passenger_groups() -> dict[str, Column]:
    """The group of a passenger in each dimension; 'unknown' for any value that has none."""
    age, known_class = C.nan_to_null("Age"), F.col("Pclass").cast("string")
    groups = {
        "sex": F.when(F.col("Sex").isin("male", "female"), F.col("Sex")),
        "class": F.when(known_class.isin("1", "2", "3"), known_class),
        "age": F.when(age < 12, "child").when(age < 18, "teen").when(age < 60, "adult").when(age >= 60, "senior"),
    }
    return {name: F.coalesce(group, F.lit("unknown")) for name, group in groups.items()}


def metrics_by_passenger_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics of every served version within each sex, class and age group of its passengers.

    The log is read once, into counts of equal outcomes; all dimensions and metrics come from those. Requests of passengers
    without a current record count as 'unknown'; health checks are left out.
    """
    log = scoring_log(spark, data_dir).where(F.col(R.ID) != HEALTH_CHECK_ID)
    outcome = [*VERSION, "label", "prediction", "probability"]
    # Equal requests of a passenger meet before the join, so a passenger with very many of them is a few rows there.
    requests = MX.evaluable(log.select(R.ID, "status", *outcome)).groupBy(R.ID, *outcome).agg(F.count(F.lit(1)).alias("requests"))
    groups = passenger_groups()
    passengers = current_records(landed_passengers(spark, data_dir)).select(R.ID, *[g.alias(name) for name, g in groups.items()])
    tallies = requests.join(passengers, R.ID, "left").fillna("unknown", list(groups)).groupBy(*outcome, *groups).agg(
        F.sum("requests").alias("requests"))
    dimensions = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("passenger_group")) for d in groups]))
    keys = [*VERSION, "dimension", "passenger_group"]
    counted = stored(tallies.select(*outcome, "requests", dimensions.alias("g")).select(*outcome, "requests", "g.*").groupBy(
        *keys, "label", "prediction", "probability").agg(F.sum("requests").alias("requests")), "group-tallies")
    sizes = counted.groupBy(*keys).agg(F.sum("requests").alias("n"))
    return MX.metric_report(counted, keys, "requests").join(sizes, keys)
