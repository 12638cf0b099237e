import pytest

from tableprep.cli import main
from tableprep.plans.report import VerificationError
from tests.support import (
    FEED_SCHEMA,
    parse_timestamp,
    award,
    to_multiset,
    build_xml_document,
    element,
    table,
    write_files,
)


def test_profile_publish_and_maintenance_commands_end_to_end(spark, tmp_path, capsys):
    first_dump = write_files(
        tmp_path / "first",
        {"a.xml": build_xml_document(element(1), element(2, "2019-01-01"))},
    )
    second_dump = write_files(
        tmp_path / "second", {"a.xml": build_xml_document(element(1), element(3))}
    )
    store_path = str(tmp_path / "store")
    feed_path = str(tmp_path / "feed")
    table(
        spark, [(1, parse_timestamp("2025-01-01"), *award(4))], FEED_SCHEMA
    ).write.parquet(feed_path)

    main(["profile", first_dump])
    assert "== summary" in capsys.readouterr().out
    main(
        [
            "publish",
            first_dump,
            store_path,
            "--format",
            "lines",
            "--report",
            str(tmp_path / "report"),
        ]
    )
    main(["verify", first_dump, store_path])
    with pytest.raises(VerificationError):
        main(["verify", second_dump, store_path])
    main(["refresh", second_dump, store_path])
    main(["merge", feed_path, store_path])
    main(["compact", store_path])
    stored_df = spark.read.parquet(store_path).select("id", "message_id")
    assert to_multiset(stored_df) == to_multiset([(1, None), (3, None), (4, 1)])


def test_jobs_without_quarantine_reject_corrupt_dump(spark, tmp_path):
    source_path = write_files(
        tmp_path / "dump", {"a.xml": build_xml_document(element(1))[:-3]}
    )
    with pytest.raises(ValueError, match="damaged"):
        main(["refresh", source_path, str(tmp_path / "store")])


def test_incremental_commands_process_available_data_and_exit(spark, tmp_path):
    source_path = write_files(
        tmp_path / "dump", {"a.xml": build_xml_document(element(1), element(2))}
    )
    feed_path = str(tmp_path / "feed")
    table(
        spark, [(1, parse_timestamp("2025-01-01"), *award())] * 2, FEED_SCHEMA
    ).write.parquet(feed_path)
    load_path, ingest_path, current_path, *other_paths = (
        str(tmp_path / name) for name in "abcdef"
    )
    main(["load", source_path, load_path])
    for command in ("publish-document", "load-typed", "publish-nested"):
        main([command, source_path, str(tmp_path / command)])
        assert spark.read.parquet(str(tmp_path / command)).count() == 2
    main(["history", feed_path, str(tmp_path / "history"), "2025-01-01"])
    versions_path = str(tmp_path / "versions")
    main(
        [
            "versions",
            str(tmp_path / "history"),
            feed_path,
            "_id",
            "received_at",
            versions_path,
        ]
    )
    assert to_multiset(spark.read.parquet(versions_path).select("name")) == {
        ("teacher",): 2
    }
    main(["ingest", source_path, ingest_path, *other_paths[:2]])
    main(["follow", "current", feed_path, current_path, other_paths[2]])
    assert [
        spark.read.parquet(path).count()
        for path in (load_path, ingest_path, current_path)
    ] == [2, 2, 1]


def test_discovers_json_paths_and_foreign_keys(spark, tmp_path, capsys):
    users_path = str(tmp_path / "users")
    posts_path = str(tmp_path / "posts")
    table(spark, [(1, '{"tags": ["a"]}')], "id int, about string").write.parquet(
        users_path
    )
    table(spark, [(1,), (1,)], "user_id bigint").write.parquet(posts_path)
    main(["load-json", users_path, "about", "id", str(tmp_path / "values")])
    assert "$.tags[]" in capsys.readouterr().out
    main(
        [
            "references",
            f"user={users_path}",
            f"post={posts_path}",
            "--report",
            str(tmp_path / "report"),
        ]
    )
    foreign_keys_df = spark.read.parquet(str(tmp_path / "report" / "foreign_keys"))
    assert to_multiset(foreign_keys_df.select("child_column", "parent_table")) == {
        ("user_id", "user"): 1
    }


def test_query_command_writes_results_to_output_path(spark, data_root, tmp_path):
    main(["query", "top_names", f"{data_root}/sf0.001", "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == 20
