import datetime as dt
import json

from tests.compare import assert_same, duck
from tickweave.plans import curves
from tickweave.plans.refdata import CLEAN_MASTER_SQL
from tickweave.sources import SCHEMAS

YIELDS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (ticker) ticker, country, upper(currency) AS currency, security_type AS curve_type,
                  TRY_CAST(regexp_extract(ticker, '\\s([0-9]{{4}})\\s+\\S+$', 1) AS INTEGER) AS matures
           FROM ({CLEAN_MASTER_SQL}) s WHERE asset_class = 'Corp' AND country IS NOT NULL AND currency IS NOT NULL AND security_type IS NOT NULL),
e AS (SELECT received_at, response_id, unnest(from_json(json_extract(payload, '$.securityData'), '["json"]')) AS entry
      FROM reference_responses WHERE json_valid(payload) AND list_contains(requested_fields, 'YAS_BOND_YLD')),
y AS (SELECT trim(entry->>'$.security') AS ticker, CAST(timezone('UTC', received_at) AS DATE) AS date, received_at, response_id,
             TRY_CAST(entry->>'$.fieldData.YAS_BOND_YLD' AS DOUBLE) AS y FROM e WHERE json_extract(entry, '$.securityError') IS NULL),
n AS (SELECT ticker, date, arg_max(y, (received_at, response_id)) AS y FROM y WHERE y IS NOT NULL GROUP BY ALL)
SELECT concat_ws(' ', country, currency, curve_type) AS curve_id, country, currency, curve_type, date, matures - year(date) AS tenor_years,
       (matures - year(date)) || 'Y' AS tenor, avg(y) AS yield, count(*) AS n_bonds
FROM n JOIN m USING (ticker) WHERE matures >= year(date) GROUP BY ALL
"""


def test_yields_match_sql(spark, sf001):
    got = curves.yield_curve_history(spark, sf001)
    assert got.count() > 0
    assert_same(got, duck(sf001), YIELDS_SQL)


def test_curves_are_found_by_any_condition(spark, sf001):
    every = curves.yield_curve_history(spark, sf001).collect()
    one = every[0]
    for column in ("country", "currency", "curve_type", "curve_id"):
        found = curves.yield_curve_history(spark, sf001, **{column: one[column].lower()}).collect()
        assert len(found) == sum(r[column] == one[column] for r in every)
    assert curves.yield_curve_history(spark, sf001, country="nowhere").count() == 0


def test_newest_yield_of_a_day_counts(spark):
    """Bonds and responses made up for the test; the last payload was cut off."""
    field = "YAS_BOND_YLD"
    members = [("A 4 2027 Corp", "US", "USD", "Bond", 2027, "c"), ("B 4 2027 Corp", "US", "USD", "Bond", 2027, "c"), ("D 4 2020 Corp", "US", "USD", "Bond", 2020, "c")]
    of = lambda values: json.dumps({"securityData": [{"security": t, "fieldData": {field: v}} for t, v in values.items()]})
    at = lambda hour: dt.datetime(2025, 6, 3, hour)
    payloads = [(1, at(9), of({"A 4 2027 Corp": 3.0, "B 4 2027 Corp": 5.0, "D 4 2020 Corp": 9.0})), (2, at(10), of({"A 4 2027 Corp": 4.0, "B 4 2027 Corp": None})),
                (3, at(11), of({"A 4 2027 Corp": 8.0})[:-5])]
    responses = spark.createDataFrame([(i, t, [field], p) for i, t, p in payloads], SCHEMAS["reference_responses"])
    got = curves.yields_by_tenor(spark.createDataFrame(members, "ticker string, country string, currency string, curve_type string, matures int, curve_id string"), responses)
    assert [(r.tenor, r["yield"], r.n_bonds) for r in got.collect()] == [("2Y", 4.5, 2)]
