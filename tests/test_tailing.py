"""Log tailing tests. All logs are synthetic, and some are intentionally corrupted."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, write_landing_files, records
from wickmill.sources import layouts, tailing
from wickmill.sources.scratch import materialize
from wickmill.sources.tailing import FILE_STATE_SCHEMA, TailConfig
from wickmill.streaming import growing_logs


def compute_resume_points(
    spark, landing: str, contents: dict[str, str], states_df, config: TailConfig
):
    write_landing_files(landing, contents)
    file_rows = [
        (name, f"file:{landing}/{name}", len(text.encode()))
        for name, text in contents.items()
    ]
    files_df = create_df(spark, "path string, location string, length long", file_rows)
    previous_df = create_df(spark, f"path string, {FILE_STATE_SCHEMA}")
    previous_df = (
        previous_df if states_df is None else states_df.select(previous_df.columns)
    )
    return materialize(
        tailing.find_resume_points(files_df.join(previous_df, "path", "left"), config)
    )


def test_new_lines_are_read_exactly_once_for_any_split_offset(spark, landing):
    text = f"\n\r\nhé\r\n{'x' * 20}\n\n1234567\nab\ncd\n€€€€\nunfinished"
    offsets = range(len(text) + 1)
    config = TailConfig(block_bytes=8)
    text_by_path = {str(offset): "" for offset in offsets}
    states_df = None
    for contents in (
        {str(offset): text[:offset] for offset in offsets},
        dict.fromkeys(text_by_path, text),
    ):
        resume_points_df = compute_resume_points(
            spark, landing, contents, states_df, config
        )
        blocks_df = materialize(tailing.read_blocks(resume_points_df))
        states_df = materialize(tailing.update_file_states(resume_points_df, blocks_df))
        for block in sorted(
            tailing.with_line_offsets(blocks_df, states_df, "lines").collect()
        ):
            assert len(block.content.encode()) <= 8 + 20
            if block.lines:
                assert block.lines_before == text_by_path[block.path].count("\n")
                text_by_path[block.path] += block.content
    assert set(text_by_path.values()) == {text.removesuffix("unfinished")}
    assert states_df.select("continues", "lines", "digests").distinct().count() == 1


def test_rewrite_is_detected_in_any_block_and_during_read(spark, landing):
    original = "a\n" * 20
    config = TailConfig(block_bytes=16)
    contents = {
        str(offset): f"{original[:offset]}b{original[offset + 1 :]}new\n"
        for offset in (0, 20, 38)
    }
    contents |= {"shorter": original[:-2], "emptied": "", "grown": f"{original}new\n"}
    resume_points_df = compute_resume_points(
        spark, landing, dict.fromkeys(contents, original), None, config
    )
    states_df = materialize(
        tailing.update_file_states(
            resume_points_df, tailing.read_blocks(resume_points_df)
        )
    )
    resume_points_df = compute_resume_points(
        spark, landing, contents, states_df, TailConfig(block_bytes=5)
    )
    assert records(resume_points_df.where("continues"), "path") == [("grown",)]

    write_landing_files(landing, {"grown": f"{original.upper()}new\n"})
    with pytest.raises(Exception, match="rewritten while it was read"):
        tailing.read_blocks(resume_points_df).collect()


def test_log_larger_than_2gb_resumes_from_offset(spark, landing):
    write_landing_files(landing, {"log": ""})
    offset = (3 << 30) + 16
    path = Path(landing, "log")
    with path.open("wb") as sparse_file:
        sparse_file.seek(offset)
        sparse_file.write(b"new\n")
    schema = f"path string, location string, end long, {FILE_STATE_SCHEMA}"
    resume_points_df = create_df(
        spark, schema, [("log", f"file:{path}", offset + 4, offset, 7, "", [], 16)]
    )
    assert records(tailing.read_blocks(resume_points_df), "block", "content") == [
        (offset // 16, "new\n")
    ]


def test_only_appended_lines_of_long_log_are_read(spark, landing, output):
    lines = [f"2025-05-01 10:00:00,A,0.5,{line_no}" for line_no in range(2, 400)]
    text = "\r\n".join([layouts.RUN_PREDICTION_HEADER, *lines, ""])
    config = TailConfig(block_bytes=500, thorough=False)
    for content in (text[:7000], text[:1000] + "?" * 5000 + text[6000:]):
        write_landing_files(landing, {"predictions/one.csv": content})
        loaded_df = growing_logs.tail_log_folder(spark, landing, output, config)
    assert records(loaded_df, "generation", "line_no", "close") == [
        (1, n, n) for n in range(2, 400)
    ]
    assert loaded_df.agg(F.sum("version_id")).first()[0] == text[7000:].count("\n")
