"""Command-line jobs run end to end on the smallest tables."""

from lodestar.jobs import price_stream, project_outliers


def test_project_outlier_job_writes_report_and_quarantine(spark, data_root, tmp_path):
    out = tmp_path / "out"
    project_outliers.main(
        [
            "--input", f"{data_root}/sf0.001/project_export_lines.parquet",
            "--output", str(out / "report"),
            "--quarantine", str(out / "rejected"),
        ]
    )
    report = spark.read.parquet(str(out / "report"))
    assert report.count() >= 1
    assert spark.read.parquet(str(out / "rejected")).count() >= 1


def test_price_stream_job_prices_and_quarantines(spark, data_root, tmp_path):
    out = str(tmp_path / "prices")
    price_stream.main(
        [
            "--history", f"{data_root}/sf0.001/house_history.parquet",
            "--records", f"{data_root}/sf0.001/listing_messages.parquet",
            "--output", out,
            "--starting-offsets", "earliest",
        ]
    )
    priced = spark.read.parquet(f"{out}/predictions")
    failed = spark.read.parquet(f"{out}/quarantine")
    assert priced.count() > 0 and failed.count() > 0
    keys = priced.select("topic", "partition", "offset")
    assert keys.count() == keys.distinct().count()


def test_upserting_exports_one_by_one_equals_one_pass(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from lodestar.jobs import upsert_projects
    from lodestar.plans import projects

    tables = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{tables}/project_export_lines.parquet")
    exports = sorted(r.export_id for r in lines.select("export_id").distinct().collect())
    assert len(exports) > 1
    current = None
    for i, export_id in enumerate(exports):
        part = str(tmp_path / f"exports-{i}")
        lines.where(F.col("export_id") == export_id).write.parquet(part)
        out = str(tmp_path / f"current-{i}")
        upsert_projects.run(spark, part, out, current)
        current = out
    stepwise = spark.read.parquet(current).select(*projects.PROJECT_COLUMNS).collect()
    assert sorted(stepwise) == sorted(projects.current_projects(spark, tables).collect())


def test_command_line_runs_a_query(spark, data_root, tmp_path):
    from lodestar.__main__ import main

    out = str(tmp_path / "out")
    main(["distance_stats", f"{data_root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).first().n > 0


def test_listing_monitor_tallies_every_distinct_record(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from lodestar.jobs import listing_monitor
    from lodestar.plans import listings

    out = str(tmp_path / "monitor")
    tables = f"{data_root}/sf0.001"
    listing_monitor.main(["--records", f"{tables}/listing_messages.parquet", "--output", out])
    feeds, hours = listing_monitor.current_tallies(spark, out)
    records = listings.dedupe_listing_messages(spark, tables).where(F.col("topic") == "listings.incoming").count()
    assert feeds.agg(F.sum("records")).first()[0] == records
    assert hours.agg(F.sum("records")).first()[0] == records


def test_project_outlier_job_reads_csv_files(spark, tmp_path):
    # Made-up projects: small ones, large ones, and one that is far from both.
    rows = [f"{i},1,0.5,100,{40 + i % 5},{1000 if i % 2 else 1000000},{500 + i % 7},900,3,12" for i in range(60)]
    rows += ["60,1,0.5,100,40,50000,500,900,3,12", "61,1,n/a,100,40,1000,500,900,3,12"]
    header = "id,status,complete,duration,elapsed,estimated,actual,base,teams,tasks"
    (tmp_path / "projects.csv").write_text("\n".join([header, *rows]) + "\n")
    report = project_outliers.run(
        spark, str(tmp_path / "projects.csv"), str(tmp_path / "report"), str(tmp_path / "rejected"), k=2
    )
    assert [r.projectid for r in report.collect()] == [60]
    assert [r.projectid for r in spark.read.parquet(str(tmp_path / "rejected")).collect()] == [61]


def test_price_job_trains_on_csv_and_takes_few_files_at_a_time(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from lodestar.sources.house_history import read_house_table, write_history_csv

    history, topic = str(tmp_path / "history.csv"), str(tmp_path / "topic")
    write_history_csv(read_house_table(spark, f"{data_root}/sf0.001/house_history.parquet"), history)
    messages = spark.read.parquet(f"{data_root}/sf0.001/listing_messages.parquet")
    # One file per group of partitions, so later files hold records as old as the first.
    messages.repartition(4, F.col("partition") % 4).write.parquet(topic)
    out = str(tmp_path / "prices")
    price_stream.main(["--history", history, "--records", topic, "--output", out, "--max-per-trigger", "1", "--starting-offsets", "earliest"])
    priced = spark.read.parquet(f"{out}/predictions")
    assert priced.select("batch_id").distinct().count() > 1
    from lodestar.operators.listings import decode_listings
    from lodestar.schemas import LISTINGS_TOPIC

    assert priced.count() == decode_listings(messages).where(F.col("topic") == LISTINGS_TOPIC).count()
