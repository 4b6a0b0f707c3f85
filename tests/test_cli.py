from __future__ import annotations

import shutil

import pytest

from matinee import cli
from matinee.operators.vector_index import VectorIndex
from matinee.streaming.sessions import SESSION_TABLE
from tests.support import bag


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def test_list_jobs_prints_descriptions(capsys):
    cli.main(["list-jobs"])
    assert "The films nearest to every question" in capsys.readouterr().out


@pytest.fixture
def paths(tmp_path):
    sources = {
        "movies": 'movieId,title,genres\n1,"Orbit, The (2010)",Sci-Fi\n',
        "links": "movieId,imdbId\n1,0000001\n",
        "scores": "movieId,tagId,relevance\n1,1,0.90\n1,2,0.5\n",
        "tags": "tagId,tag\n1,space\n2,dreams\n",
        "pages": '{"url": "https://films.example/title/tt0000001/", "genres": ["Action"]}\n',
    }
    for name, content in sources.items():
        (tmp_path / name).write_text(content)
    return [*(f"--{name}={tmp_path / name}" for name in sources), "--page-format=jsonl"]


def test_refresh_builds_named_tables_from_files(spark, run, paths):
    run("refresh", *paths, "--threshold", "0.6", "--film-table", "mine.films")
    films_df = spark.read.table("mine.films").select("title", "genres", "genome_tags")
    assert bag(films_df) == bag(
        [
            (
                "Orbit, The (2010)",
                ["Sci-Fi", "Action"],
                '[{"tag":"space","relevance":"0.90"}]',
            )
        ]
    )


def test_ask_uses_data_from_latest_refresh(run, paths, capsys, monkeypatch):
    def capture_prompt():
        capsys.readouterr()
        run("ask", "Something like Orbit?", "--model", "builtins:list")
        return capsys.readouterr().out

    run("refresh", *paths, "--threshold", "0.6")
    first_prompt = capture_prompt()
    assert '"space"' in first_prompt and '"dreams"' not in first_prompt
    with monkeypatch.context() as patch:
        patch.delattr(VectorIndex, "build")
        patch.delattr(VectorIndex, "effort_for")
        assert capture_prompt() == first_prompt
    run("refresh", *paths)
    assert '"dreams"' in capture_prompt()


def test_run_accepts_job_options_and_saves_result(run, warehouse, awkward):
    run(
        "run",
        "filtered_count",
        "--data",
        awkward.folder,
        "--set",
        "threshold=0.95",
        "--save-as",
        "mine.count",
    )
    assert bag(warehouse.read("mine.count")) == bag([(23, 3)])


def test_run_rejects_unknown_job_option(run, awkward):
    with pytest.raises(SystemExit, match="takes no option k"):
        run("run", "row_count", "--data", awkward.folder, "--set", "k=1")


def test_ask_uses_specified_model(run, awkward, capsys):
    run(
        "ask",
        "Something like Quiet Lake?",
        "--data",
        awkward.folder,
        "--model",
        "builtins:list",
    )
    assert 'context:({"title":" Quiet' in capsys.readouterr().out


def test_follow_sessions_populates_session_table(run, warehouse, awkward, tmp_path):
    (tmp_path / "in").mkdir()
    shutil.copy(awkward.path("questions"), tmp_path / "in")
    run("follow-sessions", "--inbox", tmp_path / "in")
    assert warehouse.read(SESSION_TABLE).count() == 5
