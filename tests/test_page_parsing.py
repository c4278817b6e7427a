"""Page classification against Python's strict JSON parser on generated bodies."""

import json
import os
import random

import pytest

from brewlake.functions.text import nfkc_fold
from brewlake.plans import landing
from brewlake.session import stored
from brewlake.sources.landed import documents


def _reject_constant(name):
    raise ValueError(name)


def _python_kind(body):
    if body == "":
        return "empty", None
    try:
        doc = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "corrupt", None
    return ("array", len(doc)) if isinstance(doc, list) else ("corrupt", None)


def _bodies(n=300, seed=5):
    """Made-up page bodies: valid, pretty, escaped, cut off, with trailing junk, or not arrays."""
    rng = random.Random(seed)
    out = ["", "[]", "{}", "null", "[1, {\"a\": 2}]", "  [ ]  ", "[{}] ]", "[{\"id\": \"x\"}]\n\n"]
    for i in range(n):
        recs = [{"id": f"b-{i}-{j}", "name": rng.choice(["Ale", "Bräu", "Café \"Q\"", None]),
                 "longitude": rng.choice([1.5, "2.5", None, -0.0])} for j in range(rng.randint(0, 4))]
        text = json.dumps(recs, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2]))
        r = rng.random()
        if r < 0.2 and len(text) > 2:
            text = text[: rng.randint(1, len(text) - 1)]
        elif r < 0.3:
            text = text + rng.choice([" x", "]", ",", " [1]", "\t"])
        elif r < 0.35:
            text = json.dumps({"records": recs})
        out.append(text)
    return out


def test_kinds_and_counts_match_strict_parser(spark):
    bodies = _bodies()
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i: (r.kind, r.n) for r in documents(df).selectExpr("i", "kind", "size(_elements) AS n").collect()}
    for i, b in enumerate(bodies):
        kind, n = _python_kind(b)
        assert got[i][0] == kind, (b, got[i])
        if kind == "array":
            assert got[i][1] == n, (b, got[i])


def test_valid_page_too_large_to_parse_stops_the_job(spark):
    huge = "concat('[', repeat('1,', 24000000), '1]')"
    with pytest.raises(Exception, match="too large to parse"):
        documents(spark.range(1).selectExpr(f"{huge} AS body")).select("kind").collect()
    cut_off = documents(spark.range(1).selectExpr("concat('[', repeat('1,', 9000000)) AS body"))
    assert cut_off.select("kind", "reason").first() == ("corrupt", "not_json")


def test_folding_works_on_a_frame_of_the_caller(spark):
    rows = spark.createDataFrame([(" Stra\u00dfe  X ",), (None,)], "name string")
    assert [r[0] for r in rows.select(nfkc_fold("name")).collect()] == ["strasse x", None]


def test_stored_rows_are_removed_after_use(spark):
    with stored(spark.range(5)) as rows:
        folder = rows.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0].replace("//", "")
        assert rows.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_bodies_are_parsed_once(spark, sf0001):
    for query in (landing.page_records_explode, landing.corrupt_page_report, landing.bronze_schema_union,
                  landing.declared_schema_read, landing.page_record_counts):
        plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().replace("_", "").count("parsejson") == 1, query.__name__
