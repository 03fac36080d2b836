"""Generate Buy/Wait advice for travellers' itineraries."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from faretide.models.classifiers import has_learned
from faretide.models.scoring import score_buy_wait
from faretide.operators import advice, features
from faretide.operators.cleaning import prepare_model_input
from faretide.operators.joins import asof_join
from faretide.operators.skew import bounded_tasks, repartition_by_keys
from faretide.schemas import ADVICE_REQUESTS, ITINERARY_KEY
from faretide.scratch import materialize, scope
from faretide.sources.files import write_parquet
from faretide.sources.tables import check_source_not_overwritten, read_fact, read_typed

_RULE_COLUMNS = ("latest_price", "median_30d", "recommendation")
_MODEL_COLUMNS = (
    "scored_on",
    "scored_price",
    "pct_change_7d",
    "proba_wait",
    "decision",
)


@scope()
def advise_travellers(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    requests: str | None = None,
    route: str | None = None,
    depart: date | None = None,
    asked_on: date | None = None,
) -> DataFrame:
    """Generate advice for one or more requests using the median rule and a saved model.

    Pass either a `requests` table, or `route` and `depart` for a single request, where `asked_on`
    defaults to today. Overwrites `output` with the results and returns them.
    """
    if requests and not (route or depart):
        check_source_not_overwritten(spark, requests, output)
        requests_df = read_typed(spark, requests, ADVICE_REQUESTS)
    elif route and depart and not requests:
        request = (1, route, depart, asked_on or date.today())
        fields = [
            lit(v).cast(f.dataType).alias(f.name)
            for v, f in zip(request, ADVICE_REQUESTS)
        ]
        requests_df = spark.range(1).select(*fields)
    else:
        raise ValueError(
            "give either a table of requests, or a route and a departure date"
        )
    for location in (source, model):
        check_source_not_overwritten(spark, location, output)
    fact = read_fact(spark, source)
    fitted_model = PipelineModel.load(model)
    with bounded_tasks(spark, fact.count() + requests_df.count()):
        return write_parquet(
            advise_with_rule_and_model(requests_df, fact, fitted_model), output
        )


def advise_with_rule_and_model(
    requests: DataFrame, fact: DataFrame, model: PipelineModel
) -> DataFrame:
    """Return one row per request with rule and model advice from fares as of the request date.

    The model scores the cheapest fare on the latest date that has features. The rule or model
    columns are null when that method has insufficient data.
    """
    unique_requests = materialize(advice.deduplicate_requests(requests))
    rule_advice = advice.answer_requests(unique_requests, fact).select(
        "request_id", *_RULE_COLUMNS
    )

    n_rows = fact.count() + unique_requests.count()
    itineraries = unique_requests.select(*ITINERARY_KEY).distinct()
    fares = prepare_model_input(
        repartition_by_keys(fact, ITINERARY_KEY, n_rows).join(
            itineraries, list(ITINERARY_KEY)
        )
    )
    daily_features = features.daily_features(materialize(fares)).withColumnsRenamed(
        {"route_id": "route", "snapshot_date": "scored_on"}
    )
    asof_features = asof_join(
        unique_requests,
        daily_features,
        ITINERARY_KEY,
        "asked_on",
        "scored_on",
        "inner",
        n_rows,
    )
    scored = score_buy_wait(asof_features, model).withColumnRenamed(
        "price", "scored_price"
    )
    is_trained = lit(has_learned(model))
    model_advice = scored.withColumns(
        {c: when(is_trained, col(c)) for c in ("proba_wait", "decision")}
    )
    return (
        unique_requests.join(rule_advice, "request_id", "left")
        .join(model_advice.select("request_id", *_MODEL_COLUMNS), "request_id", "left")
        .select(
            "request_id", "asked_on", *ITINERARY_KEY, *_RULE_COLUMNS, *_MODEL_COLUMNS
        )
    )
