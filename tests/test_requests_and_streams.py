"""Request/response codecs, and streams that equal batch runs across restarts."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest

from pyspark.sql import functions as F

from riskloom.plans import requests
from riskloom.plans.requests import first_deliveries, with_members


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, sent_at timestamp, received_at timestamp, "
                                       "source string, payload string")


def test_payload_decoding_edge_cases(spark):
    import datetime as dt
    t = dt.datetime(2026, 9, 1)
    # Made-up payloads for the test: good, multi-row, malformed, empty, wrong shape.
    payloads = {
        1: '{"AMT_CREDIT": {"7": 0.25}, "DAYS_EMPLOYED": {"7": null}}',
        2: '{"AMT_CREDIT": {"100002.0": 0.5, "100003": "x"}, "EXT_SOURCE_1": {"100003": 2}}',
        3: '{"AMT_CREDIT": {"7": 0.2',
        4: '{}',
        5: '{"AMT_CREDIT": 0.3}',
        6: '[1, 2]',
    }
    df = with_members(_requests(spark, [(k, t, t, "s", v) for k, v in payloads.items()]))
    got = {r.request_id: (r.members is not None, sorted(r.labels or [])) for r in df.collect()}
    assert got[1] == (True, ["7"])
    assert got[2] == (True, ["100002.0", "100003"])
    assert got[3][0] is False and got[5][0] is False and got[6][0] is False
    assert got[4] == (True, [])


def test_encode_then_decode_round_trip(spark, sf0001):
    encoded = requests.encode_score_requests(spark, sf0001).limit(20).collect()
    for r in encoded:
        body = json.loads(r.payload)
        for feature, member in body.items():
            assert list(member) == [str(r.SK_ID_CURR)]
            value = member[str(r.SK_ID_CURR)]
            assert value is None or (isinstance(value, float) and 0.0 <= value <= 1.0)


def test_first_delivery_is_earliest(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 9, 1, 12)
    rows = [(9, t0, t0 + dt.timedelta(hours=5), "a", "{}"),
            (9, t0, t0 + dt.timedelta(hours=1), "a", "{}"),
            (9, t0, t0 + dt.timedelta(hours=1), "a", "{}")]
    r = first_deliveries(_requests(spark, rows)).collect()[0]
    assert r.received_at == t0 + dt.timedelta(hours=1)
    assert r.deliveries == 3 and r.last_received_at == t0 + dt.timedelta(hours=5)


def _split_log(src, name, folder, parts=3):
    """Copy a log into ``parts`` files in ``folder`` so a stream sees several batches."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{src}/{name}.parquet")
    chunk = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}-{name}.parquet")
        pq.write_table(table.slice(i * chunk, chunk), path)
        paths.append(path)
    return paths


SCORE_COLUMNS = ["request_id", "row_label", "SK_ID_CURR", "received_at", "proba_classe_0", "proba_classe_1", "y_pred"]


def test_row_labels_are_whole_numbers(spark):
    from riskloom.functions.columns import label_key

    labels = {"100234": 100234, "100234.0": 100234, "100d": None, "9007199254740993": 9007199254740993, "1.5": None,
              "": None, None: None, "99999999999999999999": None}
    rows = spark.createDataFrame([(x,) for x in labels], "label string").select("label", label_key(F.col("label")).alias("k"))
    assert {r.label: r.k for r in rows.collect()} == labels


def test_vocabularies_of_any_size(spark):
    from riskloom.operators import encoding

    df = spark.range(20000).selectExpr("id % 10 AS k", "concat('v', id) AS c")
    vocab = encoding.fit_vocabulary(df, ["c"])
    assert vocab.count() == 20000
    shares = encoding.category_shares(df.where("id < 50") if "id" in df.columns else df.limit(50), "k", ["c"], vocab, "P_")
    assert shares.groupBy("k").agg(F.sum("share").alias("s")).where("abs(s - 1) > 1e-9").count() == 0
    assert encoding.one_hot_long(df.limit(3), "k", ["c"], vocab).where("indicator = 1").count() == 3


# A made-up model of one tree: AMT_CREDIT up to 0.5 gives a margin of -2, more gives 3, a missing value 3.
STUMP = [(0, 0, "AMT_CREDIT", 0.5, 1, 2, False, None, 10.0), (0, 1, None, None, None, None, None, -2.0, 5.0),
         (0, 2, None, None, None, None, None, 3.0, 5.0)]
LOW, HIGH = 1 / (1 + 2.718281828459045 ** 2), 1 / (1 + 2.718281828459045 ** -3)


def _log_rows():
    """Made-up deliveries in three files; what counts for a request often comes in the last one."""
    import datetime as dt

    def at(day, hour):
        return dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc)

    low, high = '{"AMT_CREDIT": {"7": 0.1}}', '{"AMT_CREDIT": {"7": 0.9}}'
    return [
        [(1, at(1, 1), at(1, 9), "a", high), (2, at(1, 1), at(1, 9), "a", high), (3, at(1, 1), at(1, 9), "a", high),
         (4, at(1, 1), at(1, 9), "a", low), (5, at(2, 1), at(2, 9), "a", '{"AMT_CREDIT": {"7": 0.1'),
         (6, at(1, 1), at(1, 2), "a", '{"AMT_CREDIT": {"8": 0.1}, "AMT_CREDIT": {"7": 0.9, "7": 0.2}}')],
        [(1, at(1, 1), at(1, 10), "a", low), (3, at(1, 1), at(1, 9), "a", low)],
        [(1, at(1, 1), at(1, 8), "a", low),           # arrived before, with another payload
         (2, at(3, 1), at(1, 8), "b", low),           # arrived before, sent on another day
         (4, at(1, 1), at(1, 8), "a", "{}"),          # arrived before, without rows
         (5, at(2, 1), at(2, 8), "a", high)],         # arrived before, well formed
    ], {1: ("7", LOW, at(1, 8)), 2: ("7", LOW, at(1, 8)), 3: ("7", LOW, at(1, 9)), 5: ("7", HIGH, at(2, 8)),
        6: ("7", LOW, at(1, 2))}


@pytest.fixture(scope="module")
def corrected_log(spark):
    """Folders with the log as one file, and as files that arrive one by one."""
    from riskloom.sources.tables import SCHEMAS

    files, want = _log_rows()
    work = tempfile.mkdtemp(prefix="riskloom-corrected-")
    schema = SCHEMAS["score_requests"]
    spark.createDataFrame([r for f in files for r in f], schema).write.parquet(f"{work}/whole/score_requests.parquet")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/staged/{i}")
    for folder in ("whole", "landing"):
        spark.createDataFrame(STUMP, SCHEMAS["model_nodes"]).write.parquet(f"{work}/{folder}/model_nodes.parquet")

    def run(job, name, **options):
        """The job's result after each file has come and the stream has stopped in between."""
        landing = f"{work}/{name}"
        shutil.copytree(f"{work}/landing", landing)
        for i in range(len(files)):
            part = next(x for x in os.listdir(f"{work}/staged/{i}") if x.endswith(".parquet"))
            shutil.copy(f"{work}/staged/{i}/{part}", f"{landing}/score_requests_{i}.parquet")
            found = job(spark, landing, f"{work}/{name}-state/ckpt", f"{work}/{name}-state/out", **options)
        return found

    return f"{work}/whole", run, want


def _exact(rows):
    return {r.request_id: (r.row_label, pytest.approx(r.proba_classe_1), r.received_at.astimezone()) for r in rows}


def test_repeated_names_in_payloads(spark, corrected_log):
    """Of equal names the last counts, for members and for labels inside them."""
    rows = requests.decode_score_requests(spark, corrected_log[0]).where("request_id = 6").collect()
    assert [(r.feature, r.row_label, r.value) for r in rows] == [("AMT_CREDIT", "7", 0.2)]
