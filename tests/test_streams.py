"""Streams equal their batch results across micro-batch splits and restarts."""

from dealmeter.operators import intake
from dealmeter.operators import changes as ch
from dealmeter.plans import provisioning
from dealmeter.schemas import INPUT_SCHEMAS, OPPORTUNITY_CHANGE
from dealmeter.sources.tables import Tables, scan_table
from dealmeter.streaming import envelope_intake, opportunity_state, order_wait, usage_tiers, won_requests
from dealmeter.streaming.sources import change_stream


def _land(spark, feed, folder, parts):
    """Write the feed as several files, one per part, like landed deliveries."""
    rows = feed.withColumn("_part", (feed["change_id"] % parts).cast("int"))
    for i in range(parts):
        (rows.where(rows["_part"] == i).drop("_part").coalesce(1)
         .write.mode("errorifexists").parquet(f"{folder}/staging/p{i}"))
    return [f"{folder}/staging/p{i}" for i in range(parts)]


def _publish(spark, src, dest, name):
    """Copy one landed part into the stream's source folder under a stable file name."""
    files = [f for f in spark.read.parquet(src).inputFiles()]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(files[0])
    d = jvm.org.apache.hadoop.fs.Path(f"{dest}/{name}")
    jvm.org.apache.hadoop.fs.FileUtil.copy(s.getFileSystem(conf), s, d.getFileSystem(conf), d, False, conf)


def test_won_requests_survive_restart_and_redelivery(spark, sf0001, scratch):
    feed = Tables(spark, sf0001).opportunity_change
    # Redeliver some winning changes in a later file.
    copies = intake.detect_won(feed).select("change_id").limit(20).join(feed, "change_id").dropDuplicates(["change_id"])
    parts = _land(spark, feed, scratch, 4)
    src = f"{scratch}/source"
    sink, ckpt = f"{scratch}/requests", f"{scratch}/checkpoint"
    for i in range(2):
        _publish(spark, parts[i], src, f"opportunity_change_{i}.parquet")
    won_requests.start_won_requests(change_stream(spark, src, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    for i in range(2, 4):
        _publish(spark, parts[i], src, f"opportunity_change_{i}.parquet")
    copies.select(*[f.name for f in OPPORTUNITY_CHANGE.fields]).coalesce(1).write.parquet(f"{scratch}/staging/copies")
    _publish(spark, f"{scratch}/staging/copies", src, "opportunity_change_9.parquet")
    won_requests.start_won_requests(change_stream(spark, src, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    got = scan_table(spark, sink, won_requests.request_schema())
    want = intake.detect_won(feed)
    assert got.count() == want.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_state_stream_equals_batch_whatever_the_split(spark, sf0001, scratch):
    feed = Tables(spark, sf0001).opportunity_change
    parts = _land(spark, feed, scratch, 3)
    src = f"{scratch}/source"
    table = opportunity_state.state_table(spark, f"{scratch}/state")
    ckpt = f"{scratch}/checkpoint"
    # Deliver the parts in reverse order, stopping and restarting in between.
    for n, i in enumerate([2, 0, 1]):
        _publish(spark, parts[i], src, f"opportunity_change_{n}.parquet")
        opportunity_state.start_state_stream(change_stream(spark, src), table, ckpt).awaitTermination()
    got = table.read()
    want = ch.current_state(ch.dedup_changes(feed)).select(*opportunity_state.STATE_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

    table.fold()
    assert table.log.read(since=table.folded.latest_version()).count() == 0
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_streams_read_tables_kept_as_part_files(spark, sf0001, scratch):
    for name in INPUT_SCHEMAS:
        rows = getattr(Tables(spark, sf0001), name)
        rows.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (won_requests.won_request_stream, opportunity_state.opportunity_state_stream,
                envelope_intake.envelope_stream_intake, order_wait.order_wait_stream, usage_tiers.usage_tier_stream):
        want = sorted(map(tuple, job(spark, sf0001).collect()), key=str)
        assert want and sorted(map(tuple, job(spark, scratch).collect()), key=str) == want


def test_jobs_see_files_that_landed_since_the_last_call(spark, sf0001, scratch):
    feed = Tables(spark, sf0001).opportunity_change
    for part in (0, 1):
        feed.where(feed["change_id"] % 2 == part).write.mode("append").parquet(f"{scratch}/opportunity_change.parquet")
        got = provisioning.won_transitions(spark, scratch).count()
    assert got == provisioning.won_transitions(spark, sf0001).count()
