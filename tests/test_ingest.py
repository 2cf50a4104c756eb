"""Step-wise ingestion, resumption and streaming all give the catalog of the
closed-form replay."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from modelcatalog.plans import ingest as I
from modelcatalog.plans import jobs
from modelcatalog.plans.replay import Replay
from modelcatalog.schemas import ALL_TABLES, CHILD_TABLES, REGISTRY
from modelcatalog.session import scratch_path
from modelcatalog.sources.tables import TABLE_NAMES, read_inputs, read_table
from modelcatalog.streaming import jobs as stream_jobs


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def replayed(spark, folder):
    return Replay(read_inputs(spark, folder))


@pytest.fixture(scope="module")
def stored(spark, folder):
    store = I.CatalogStore(spark, scratch_path(spark, "catalog"))
    I.ingest_runs(read_inputs(spark, folder), store)
    return store


@pytest.mark.parametrize("table", ALL_TABLES)
def test_stepwise_equals_replay(stored, replayed, table):
    want = replayed.registry if table == REGISTRY else replayed.child_rows(table)
    assert bag(stored.read()[table]) == bag(want)


def test_stepwise_summaries(stored, replayed):
    assert bag(stored.summaries()) == bag(replayed.run_summary())


def test_rerun_changes_nothing(spark, stored, folder):
    before = stored.last_commit()
    I.ingest_runs(read_inputs(spark, folder), stored)
    assert stored.last_commit() == before


@pytest.mark.parametrize("stop_at", [("registered", 2, None), ("settled", 3, None), ("wrote", 6, REGISTRY)])
def test_resume_after_stop(spark, folder, replayed, stop_at):
    store = I.CatalogStore(spark, scratch_path(spark, "resume"))

    def hook(step):
        if step == stop_at:
            raise I.StopRequested(str(step))

    with pytest.raises(I.StopRequested):
        I.ingest_runs(read_inputs(spark, folder), store, stop_hook=hook)
    last = store.last_commit()
    assert last is None or last[1] < stop_at[1]
    I.ingest_runs(read_inputs(spark, folder), store)
    cat = store.read()
    assert bag(cat[REGISTRY]) == bag(replayed.registry)
    for t in CHILD_TABLES:
        assert bag(cat[t]) == bag(replayed.child_rows(t)), t


def test_only_changed_files_are_written(spark, folder, stored, replayed):
    """A load holds a file only if what was decoded differs from the load before it."""
    loaded = {r.FileId for r in stored.sources().collect()}
    assert loaded == {r.FileId for r in replayed.winners.collect()}
    content = {(r.run_id, r.file_path): r.fingerprint for r in replayed.fingerprints.collect()}
    ids = {r.file_path: r.FileId for r in replayed.file_ids.collect()}
    want, before = Counter(), {}
    for r in replayed.attempts.where("Status = 'Success'").orderBy("run_id").collect():
        if before.get(r.file_path) != content[r.run_id, r.file_path]:
            want[r.run_id, ids[r.file_path]] += 1
            before[r.file_path] = content[r.run_id, r.file_path]
    got = set()
    for run_id in I.run_ids(read_inputs(spark, folder)):
        loads = [r.load for r in stored.settled(stored.open_scan(run_id)).select("load").distinct().collect() if r.load and f"run-{run_id:06d}" in r.load]
        for t in CHILD_TABLES if loads else []:
            got |= {(run_id, r.FileId) for r in spark.read.parquet(*[f"{x}/{t}" for x in loads]).select("FileId").distinct().collect()}
    assert got <= set(want) and len(got) > 0.9 * len(want)  # a model can be empty
    assert len(want) < replayed.attempts.where("Status = 'Success'").count() / 2


def test_stopped_scan_progress(spark, folder, replayed):
    root = scratch_path(spark, "stopped")
    got = {r.FilePath: r for r in jobs.stopped_scan_progress(spark, folder, store_root=root).collect()}
    run = read_inputs(spark, folder).scan_runs.orderBy(F.desc("run_id")).first()
    ids = {r.file_path: r.FileId for r in replayed.file_ids.collect()}
    counts = {}
    for n in (run.run_id - 1, run.run_id):
        counts[n] = {r.FileId: sum(r[1:]) for r in jobs.P.child_row_counts(jobs.replay(spark, folder, through_run=n).catalog()).collect()}
    want = {}
    for a in replayed.attempts.orderBy("run_id").collect():
        late = a.run_id == run.run_id and a.readable and len(a.FileName) <= 255 and len(a.file_path) <= 1024 \
            and (a.decoded_at is None or a.decoded_at > run.started_at + timedelta(minutes=90))
        after = counts[run.run_id - late] if a.run_id == run.run_id else counts[run.run_id - 1]
        want[a.file_path] = (ids[a.file_path], a.FileHash, "Pending" if late else a.Status, after.get(ids[a.file_path], 0))
    assert {p: tuple(r)[1:] for p, r in got.items()} == want
    assert "Pending" in {r.Status for r in got.values()}
    store = I.CatalogStore(spark, root)
    assert store.last_commit()[1] == run.run_id - 1
    settled = store.settled(store.open_scan(run.run_id)).count()
    I.ingest_runs(read_inputs(spark, folder), store)
    assert bag(store.read()[REGISTRY]) == bag(replayed.registry)
    assert 0 < settled < store.settled(store.open_scan(run.run_id)).count() == store.summaries().where(f"run_id = {run.run_id}").first().total


def test_next_run_from_stored_catalog(spark, folder):
    reg = jobs.ingest_next_run(spark, folder, run_id=4, store_root=scratch_path(spark, "next"))
    want = Replay(read_inputs(spark, folder).through_run(4)).registry
    assert bag(reg) == bag(want)
    before = Replay(read_inputs(spark, folder).through_run(3)).registry
    untouched = before.where(~F.col("FilePath").startswith("/srv/bi-share/reports/Sales/"))
    assert bag(reg.join(untouched.select("FilePath"), "FilePath", "left_semi").select(*before.columns)) \
        == bag(untouched)


def test_stream_ingest_equals_batch(spark, folder, replayed):
    root = scratch_path(spark, "stream")
    store = stream_jobs.stream_ingest(spark, folder, root)
    assert bag(store.read()[REGISTRY]) == bag(replayed.registry)
    got = store.committed_extra(I.TRANSITIONS, I.TRANSITION_SCHEMA)
    assert bag(got) == bag(jobs.P.status_transitions(replayed.attempts_in_order()))
    again = stream_jobs.stream_ingest(spark, folder, root)
    assert again.last_commit() == store.last_commit()


def test_stream_decode_outcomes(spark, folder):
    got = stream_jobs.stream_decode_outcomes(spark, folder, scratch_path(spark, "decode-counts"))
    answers = read_inputs(spark, folder).decoded_models.join(
        read_inputs(spark, folder).scan_runs.select("run_id", "finished_at"), "run_id", "left")
    want = answers.groupBy("run_id", F.coalesce("error_kind", F.lit("Model")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("decodes"),
        F.sum((F.col("decoded_at") > F.col("finished_at")).cast("long")).alias("late"))
    assert bag(got.select("run_id", "outcome", "decodes", "late")) == bag(want)


def test_ingest_jobs_with_shared_replay(spark, folder):
    want = bag(jobs.replay(spark, folder).registry)
    assert bag(jobs.ingest_all_runs(spark, folder)) == want
    assert bag(jobs.resume_after_stop(spark, folder)) == want
    first = Replay(read_inputs(spark, folder).through_run(1)).registry
    assert bag(jobs.ingest_first_load(spark, folder)) == bag(first)


def add_runs(spark, source, folder, runs, late=None):
    """Append scan runs to tables kept as folders; decoder answers of run ``late`` are held back for a third of the files."""
    held = F.pmod(F.xxhash64("file_path"), F.lit(3)) == 0
    for name in TABLE_NAMES[:4]:
        rows = read_table(spark, source, name)
        part = rows.where(F.col("run_id").isin(runs))
        if name == "decoded_models" and late in runs:
            part = part.where((F.col("run_id") != late) | ~held)
        elif name == "decoded_models" and late is not None:
            part = part.unionByName(rows.where((F.col("run_id") == late) & held))
        part.write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_runs_added_later_are_ingested(spark, data_root, tmp_path):
    source, root = str(data_root / "sf0.001"), scratch_path(spark, "growing")
    add_runs(spark, source, tmp_path, [1, 2])
    jobs.ingest_all_runs(spark, str(tmp_path), root)
    add_runs(spark, source, tmp_path, [3])
    want = Replay(read_inputs(spark, source).through_run(3)).registry
    assert bag(jobs.ingest_all_runs(spark, str(tmp_path), root)) == bag(want)


def test_streams_of_growing_tables(spark, data_root, tmp_path):
    source, root = str(data_root / "sf0.001"), scratch_path(spark, "growing-stream")
    add_runs(spark, source, tmp_path, [1, 2, 3], late=3)
    store = stream_jobs.stream_ingest(spark, str(tmp_path), root, ended=False)
    assert store.last_commit()[1] == 1
    add_runs(spark, source, tmp_path, [4], late=3)
    stream_jobs.stream_ingest(spark, str(tmp_path), root)
    want = Replay(read_inputs(spark, source).through_run(4)).registry
    assert bag(store.read()[REGISTRY]) == bag(want)
