"""What the audience reports store and read again. All payloads are made up."""

from pyspark.sql import functions as F

from audora.operators import profiles as PR
from audora.plans import demographics
from audora.session import materialize_columns

PAYLOADS = ['{"state": "CA", "family": {"estimated_wealth": [10, 20]}}', '{"state": "NY", "interests": {"golf": 7}}', None]


def _matches(spark, payloads):
    return spark.createDataFrame([(i, "x@example.com", p, "s") for i, p in enumerate(payloads)], "record_id long, email string, payload string, external_store_id string")


def test_sections_read_only_their_columns_of_a_stored_profile(spark):
    profile = PR.profile_a(_matches(spark, PAYLOADS), scores=True)
    stored = materialize_columns(profile)
    assert sorted(stored.collect()) == sorted(profile.collect())
    states = stored.select("state")
    assert "ReadSchema: struct<state:string>" in states._jdf.queryExecution().executedPlan().toString()


def test_a_profile_with_both_bounds_settles_them_without_the_payloads(spark):
    profile = PR.profile_a(_matches(spark, PAYLOADS))
    unread = _matches(spark, PAYLOADS).withColumn("payload", F.raise_error(F.lit("payload was read")).cast("string"))
    assert demographics.has_wealth_bounds(unread, profile)
    # Bounds that aren't numbers still are bounds, which only the payloads tell.
    texts = _matches(spark, ['{"family": {"estimated_wealth": ["low", "high"]}}'])
    assert demographics.has_wealth_bounds(texts, PR.profile_a(texts))
    none = _matches(spark, PAYLOADS[1:])
    assert not demographics.has_wealth_bounds(none, PR.profile_a(none))
