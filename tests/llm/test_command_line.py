"""Tests for the corpus report CLI. The chat turn and tool definition are synthetic."""

import runpy


def test_cli_runs_report_with_arguments(spark, frame, tmp_path, monkeypatch):
    turn = (1, 0, "assistant", '<tool_call>{"id": "a", "name": "add"}</tool_call>')
    chats = frame([turn], "conv_id long, turn long, role string, text string")
    chats.write.parquet(f"{tmp_path}/conversations.parquet")
    (tmp_path / "tools.json").write_text('{"add": {"required": ["a"]}}')
    arguments = [str(tmp_path), f"{tmp_path}/tools.json", "--result", f"{tmp_path}/out"]
    monkeypatch.setattr("sys.argv", ["tablewright.llm", "chat_report", *arguments])
    runpy.run_module("tablewright.llm", run_name="__main__")
    problems = spark.read.parquet(f"{tmp_path}/out").first().problems
    assert problems == ["missing_result:a", "required:add.a"]
