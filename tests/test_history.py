"""History file ownership and the versioned monthly refresh."""

import datetime as dt

from flowcast.sources import history

OBS_SCHEMA = "source_file string, date date, flow_cmd double, qualifier string, downloaded_on date"
D1 = dt.date(2026, 1, 1)
D2 = dt.date(2026, 2, 1)
D3 = dt.date(2026, 3, 1)


def test_longest_id_owns_a_file_and_smallest_name_is_chosen(spark):
    requested = spark.createDataFrame([("N3310",), ("N3310_S",), ("Q9",)], "station_id string")
    rows = [
        ("N3310_FLOW_cmd.csv", D1, 1.0, None, D1),
        ("N3310_v2_FLOW_cmd.csv", D1, 2.0, None, D1),
        ("N3310_S_FLOW_cmd.csv", D1, 3.0, None, D1),
        ("N3310_S_STG_ft.csv", D1, 4.0, None, D1),
        ("Z1_FLOW_cmd.csv", D1, 5.0, None, D1),
    ]
    observed = spark.createDataFrame(rows, OBS_SCHEMA)
    got = {
        (r["source_file"], r["station_id"]): (r["longest"], r["chosen"])
        for r in history.history_file_matches(requested, observed).collect()
    }
    assert got == {
        ("N3310_FLOW_cmd.csv", "N3310"): (True, True),
        ("N3310_v2_FLOW_cmd.csv", "N3310"): (True, False),
        ("N3310_S_FLOW_cmd.csv", "N3310"): (False, False),
        ("N3310_S_FLOW_cmd.csv", "N3310_S"): (True, True),
    }
    scan = {(r["station_id"], r["flow_cmd"]) for r in history.observed_flow_scan(requested, observed).collect()}
    assert scan == {("N3310", 1.0), ("N3310_S", 3.0)}


def test_newest_download_wins_and_null_is_kept(spark):
    requested = spark.createDataFrame([("A",)], "station_id string")
    rows = [
        ("A_FLOW_cmd.csv", D1, 1.0, "P", D1),
        ("A_FLOW_cmd.csv", D1, None, "M", D2),
        ("A_FLOW_cmd.csv", D2, 7.0, None, D2),
    ]
    out = {
        r["date"]: (r["flow_cmd"], r["qualifier"], r["downloaded_on"])
        for r in history.observed_flow_scan(requested, spark.createDataFrame(rows, OBS_SCHEMA)).collect()
    }
    assert out == {D1: (None, "M", D2), D2: (7.0, None, D2)}


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_refresh_is_idempotent_ordered_and_versioned(spark, scratch_dir):
    downloads = {
        D1: [("F_FLOW_cmd.csv", D1, 1.0, "P", D1), ("F_FLOW_cmd.csv", D1 + dt.timedelta(days=1), 2.0, None, D1)],
        D2: [("F_FLOW_cmd.csv", D1, 1.5, None, D2), ("F_FLOW_cmd.csv", D2, 3.0, "P", D2)],
        D3: [("F_FLOW_cmd.csv", D2, 3.5, None, D3)],
    }
    frames = {d: spark.createDataFrame(rows, OBS_SCHEMA) for d, rows in downloads.items()}
    path = None
    for i, d in enumerate(sorted(frames)):
        new = f"{scratch_dir}/v{i}"
        history.refresh_observed_history(spark, path, frames[d], new)
        path = new
    one_by_one = _as_set(spark.read.parquet(path))
    everything = frames[D1].unionByName(frames[D2]).unionByName(frames[D3])
    at_once = _as_set(history.refresh_observed_history(spark, None, everything, f"{scratch_dir}/all"))
    assert one_by_one == at_once
    again = _as_set(history.refresh_observed_history(spark, path, frames[D2], f"{scratch_dir}/again"))
    assert again == one_by_one
    assert one_by_one == {
        ("F_FLOW_cmd.csv", D1, 1.5, None, D2),
        ("F_FLOW_cmd.csv", D1 + dt.timedelta(days=1), 2.0, None, D1),
        ("F_FLOW_cmd.csv", D2, 3.5, None, D3),
    }
    assert len(_as_set(spark.read.parquet(f"{scratch_dir}/v0"))) == 2
