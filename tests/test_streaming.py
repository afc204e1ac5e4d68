"""Streaming jobs give the batch answers whatever the arrival order, including
late lines, replayed copies and a restart from the checkpoint."""

import os
from datetime import datetime

import pyarrow.parquet as pq

from marquee.plans.cleaning import build_catalog
from marquee.plans.merge import dated_films
from marquee.sources.catalog import read_catalog
from marquee.sources.tables import load_table
from marquee.streaming import catalog_stream as CS
from marquee.streaming import fetch_stream as FS
from marquee.streaming import snapshot_stream as SS
from marquee.streaming import surge_stream as VS
from tests.conftest import data_dir


def _split_into_files(table_path, out_dir, pieces, order_desc=True):
    """Land a table as several Parquet files, newest lines first so older lines arrive late."""
    t = pq.read_table(table_path)
    key = "landed_at" if "landed_at" in t.column_names else "fetched_at"
    t = t.sort_by([(key, "descending" if order_desc else "ascending")])
    os.makedirs(out_dir, exist_ok=True)
    step = max(1, (t.num_rows + pieces - 1) // pieces)
    for i in range(0, t.num_rows, step):
        pq.write_table(t.slice(i, step), os.path.join(out_dir, f"part-{i // step:04d}.parquet"))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_stream_catalog_equals_batch_with_late_lines_and_restart(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    _split_into_files(f"{base}/film_batches.parquet", src, 4)
    files = sorted(os.listdir(src))
    held = f"{scratch}/held"
    os.makedirs(held)
    os.replace(os.path.join(src, files[-1]), os.path.join(held, files[-1]))
    out, ck = f"{scratch}/catalog", f"{scratch}/ck"
    for q in CS.start_catalog_stream(CS.read_line_stream(spark, src, max_files_per_trigger=1),
                                     out, f"{scratch}/quarantine", ck):
        q.awaitTermination()
    os.replace(os.path.join(held, files[-1]), os.path.join(src, files[-1]))
    for q in CS.start_catalog_stream(CS.read_line_stream(spark, src, max_files_per_trigger=1),
                                     out, f"{scratch}/quarantine", ck):
        q.awaitTermination()
    batch = build_catalog(load_table(spark, base, "film_batches"))
    assert _sorted(read_catalog(spark, out).collect()) == _sorted(batch.collect())
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    from marquee.plans.cleaning import catalog_rejects
    assert quarantined.count() == catalog_rejects(load_table(spark, base, "film_batches")).count()


def test_stream_outcomes_count_each_response_once(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    _split_into_files(f"{base}/api_responses.parquet", src, 3)
    # the same responses landed a second time
    _split_into_files(f"{base}/api_responses.parquet", f"{scratch}/src/again", 2, order_desc=False)
    for name in os.listdir(f"{scratch}/src/again"):
        os.replace(f"{scratch}/src/again/{name}", f"{src}/again-{name}")
    os.rmdir(f"{scratch}/src/again")
    out, ck = f"{scratch}/counts", f"{scratch}/ck"
    FS.start_outcome_stream(FS.read_response_stream(spark, src, max_files_per_trigger=1), out, ck).awaitTermination()
    got = {(r["endpoint"], r["outcome"]): r["responses"] for r in spark.read.parquet(out).collect()}
    expected = {(r["endpoint"], r["outcome"]): r["responses"]
                for r in FS.outcome_counts(load_table(spark, base, "api_responses")).collect()}
    assert got == expected


def test_stream_snapshot_keeps_newest_line(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    _split_into_files(f"{base}/film_batches.parquet", src, 4)
    root, ck = f"{scratch}/snapshot", f"{scratch}/ck"
    stream = SS.start_snapshot_stream(CS.read_line_stream(spark, src, max_files_per_trigger=1), root, ck, compact_every=3)
    stream.awaitTermination()
    assert all(not p["stateOperators"] for p in stream.recentProgress)
    assert os.listdir(f"{root}/compacted") == ["upto=2"]
    got = SS.current_snapshot(spark, root)
    expected = SS.latest_snapshots(load_table(spark, base, "film_batches")).select(*SS.SNAPSHOT_COLUMNS)
    assert got.count() == got.select("id").distinct().count()
    assert _sorted(got.collect()) == _sorted(expected.collect())
    # brute force: newest landed accepted line per id
    from tests.cleaning_rules import clean
    best = {}
    for r in pq.read_table(f"{base}/film_batches.parquet").to_pylist():
        row = clean(r["line"])
        if row is None:
            continue
        k = (r["landed_at"], r["line_id"])
        if row[0] not in best or k > best[row[0]][0]:
            best[row[0]] = (k, row)
    assert {i: v[1] for i, v in best.items()} == {r["id"]: tuple(r)[:-1] for r in got.collect()}
    # Folding the changes into a compacted version changes nothing, and later changes still apply.
    upto = SS.compact_snapshot(spark, root)
    assert _sorted(SS.current_snapshot(spark, root).collect()) == _sorted(expected.collect())
    assert upto == 3
    assert SS.compact_snapshot(spark, root) == 3  # nothing new: the version being read is not rewritten
    assert _sorted(SS.current_snapshot(spark, root).collect()) == _sorted(expected.collect())


def test_snapshot_changes_after_compaction(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    _split_into_files(f"{base}/film_batches.parquet", src, 4, order_desc=False)
    files = sorted(os.listdir(src))
    held = f"{scratch}/held"
    os.makedirs(held)
    for name in files[2:]:
        os.replace(os.path.join(src, name), os.path.join(held, name))
    root, ck = f"{scratch}/snapshot", f"{scratch}/ck"
    SS.start_snapshot_stream(CS.read_line_stream(spark, src, max_files_per_trigger=1), root, ck).awaitTermination()
    SS.compact_snapshot(spark, root)
    for name in files[2:]:
        os.replace(os.path.join(held, name), os.path.join(src, name))
    SS.start_snapshot_stream(CS.read_line_stream(spark, src, max_files_per_trigger=1), root, ck).awaitTermination()
    expected = SS.latest_snapshots(load_table(spark, base, "film_batches")).select(*SS.SNAPSHOT_COLUMNS)
    assert _sorted(SS.current_snapshot(spark, root).collect()) == _sorted(expected.collect())


def test_vote_surges_with_late_lines_and_a_restart(spark, scratch):
    base, src, held = data_dir("sf0.01"), f"{scratch}/src", f"{scratch}/held"
    expected = _sorted(VS.vote_surges(dated_films(load_table(spark, base, "film_batches"))).collect())
    assert expected
    _split_into_files(f"{base}/film_batches.parquet", src, 4)
    late = sorted(os.listdir(src))[2:]  # the oldest lines arrive after a restart
    os.makedirs(held)
    for name in late:
        os.replace(f"{src}/{name}", f"{held}/{name}")
    for _ in range(2):
        lines = CS.read_line_stream(spark, src, max_files_per_trigger=1)
        VS.watch_votes(lines, f"{scratch}/votes", f"{scratch}/ck").awaitTermination()
        got = _sorted(VS.current_surges(spark, f"{scratch}/votes").collect())
        assert (got == expected) == (not os.listdir(held))
        for name in os.listdir(held):
            os.replace(f"{held}/{name}", f"{src}/{name}")


def test_a_late_snapshot_withdraws_the_alert_it_disproves(spark):
    def at(hour):
        return datetime(2026, 1, 1 + hour // 24, hour % 24)

    rows = [(1, at(1), 1, "A", 100), (1, at(50), 2, "A", 110), (1, at(51), 3, "A", 110), (2, at(1), 4, "B", 9), (2, at(2), 5, "B", 90),
            (3, at(1), 6, "C", 100), (3, at(2), 7, "C", 200), (3, at(2), 8, "C", None), (3, at(3), 9, "C", 109)]
    late = [(1, at(49), 10, "A", 105), (2, at(1), 11, "B", 10)]
    schema = "id long, landed_at timestamp, line_id long, title string, vote_count long"

    def alerts(rows):
        return sorted((r["id"], r["vote_count"], r["previous_vote_count"]) for r in VS.vote_surges(spark.createDataFrame(rows, schema)).collect())

    assert alerts(rows) == [(1, 110, 100)]  # exactly 10 % counts
    assert alerts(rows + late) == [(2, 90, 10)]


def test_streaming_jobs_read_a_table_stored_as_a_folder(spark, scratch):
    from marquee import queries as Q
    source = data_dir("sf0.001")
    for table in ("film_batches", "api_responses"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (Q.stream_build_catalog, Q.stream_fetch_outcomes, Q.stream_latest_snapshot):
        whole = job(spark, source)
        assert whole.count() > 0
        assert job(spark, scratch).count() == whole.count()
