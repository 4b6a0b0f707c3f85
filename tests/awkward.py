"""A small edge-case test dataset. All data is synthetic, including the contact details and malformed JSON."""

from __future__ import annotations

import json
import math
from datetime import timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.sources.schemas import SCHEMAS
from tests.support import at


def vector(*leading: float | None) -> list[float | None]:
    return [*leading, *[0.0] * (32 - len(leading))]


def url(suffix: str) -> str:
    return f"https://films.example/title/{suffix}"


def request(*rows: list, columns: tuple[str, ...] = ("query",)) -> str:
    return json.dumps({"dataframe_split": {"columns": columns, "data": rows}})


def response(*predictions) -> str:
    return json.dumps({"predictions": predictions})


def make_page_json(url_suffix: str, **fields) -> str:
    return json.dumps({"url": url(url_suffix), **fields})


def epoch_millis_at(minutes: float) -> int:
    return int(at(minutes).replace(tzinfo=timezone.utc).timestamp() * 1000)


LONG_PLOT = " ".join(f"word{i % 90}" for i in range(113))
PII_TEXT = "Mail a.b@c.example+x@y.example or +1 555-010-0199"
UNSAFE_RESPONSE = response("zonk, Zonk! 555 010 0199")
VALID_RESPONSE = response(url("tt0000001/"))
DUPLICATE_EXCHANGE = (
    1,
    7,
    at(0),
    "chat",
    1,
    200,
    100,
    request(["More like 'Orbit'?"]),
    VALID_RESPONSE,
    ["1", "2"],
)
DUPLICATE_QUESTION = (
    1,
    7,
    at(0),
    "I loved 'The Orbit', more sci-fi or DRAMA?",
    "emb-b",
    vector(1.0, 0.1),
    "title",
)

TABLES = {
    "genome_tags": [
        ("1", "space"),
        ("2", "dreams"),
        ("2", 'say "hi", \\ é'),
        ("3", "heist"),
        ("3", "heist"),
        ("4", None),
        ("5", ""),
        ("6", "two\nlines"),
        ("", "empty id"),
        (None, "no id"),
    ],
    "genome_scores": [
        ("1", "1", "0.90"),
        ("1", "2", "0.40025"),
        ("1", "3", "0.4"),
        ("1", "4", " 0.7"),
        ("2", "1", "0.1"),
        ("2", "2", None),
        ("2", "3", "n/a"),
        ("2", "6", "7.0E-01"),
        ("3", "9", "0.8"),
        ("3", "01", "0.8"),
        ("3", "", "0.8"),
        ("4", "3", ".7"),
        ("4", "3", ".7"),
        ("4", "1", "0.7"),
        ("5", "1", "NaN"),
        ("5", "5", "62"),
        ("5", "3", "0,7"),
        ("10", "1", "1"),
        ("10", "2", "-0.5"),
        ("99", "1", "0.5"),
        ("", "1", "0.6"),
        (None, "1", "0.6"),
        (None, None, None),
    ],
    "movies": [
        ("1", "Orbit, The (2010)", "Sci-Fi|Thriller"),
        ("2", ' Quiet "Lake", A (1999) ', "Drama| drama |"),
        ("3", "No Link (2001)", None),
        ("4", "Short Id (2005)", "Crime|Crime"),
        ("5", "Twice (2012)", "Comedy"),
        ("5", "Twice Again (Другой) (2012)", "Drama"),
        ("6", "Café Été (1987)", "(none listed)"),
        ("7", "", ""),
        ("8", "Carriage\rReturn\r\nInside", "#Drama"),
        ("9", "Orbit (1970)", "Drama"),
        ("10", "Line\nBreak \\ (2000)", "Comedy|Drama"),
        ("10", "Line\nBreak \\ (2000)", "Comedy|Drama"),
        ("", "Empty Id (1990)", "Drama"),
        (None, "No Id (1990)", "Drama"),
        (None, None, None),
    ],
    "links": [
        ("1", "0000001", "a"),
        ("2", "0000002", "a"),
        ("4", "4", ""),
        ("5", "0000005", ""),
        ("5", "0000005", None),
        ("6", None, "0000001"),
        ("7", "", None),
        ("9", "tt0000009", "b"),
        ("10", "0000001", "b"),
        ("88", "0000088", None),
        ("", "0000077", None),
        (None, "0000066", "a"),
    ],
    "title_pages": [
        {
            "url": url("tt0000001/"),
            "title": "The Orbit",
            "genres": ["Thriller", None, "sci-fi", None],
            "details_release_date": "7/16/2010 (Freedonia)",
            "storyline": 'A {question} in space,\t"space" and $1 \\ %s {context} 🚀.',
            "awards": "2 wins",
            "imdb_rating": 7.0,
            "imdb_rating_count": 100,
            "top_cast": ["Ana D. Ríos", None, "...", "Bo Lin"],
            "credit": ["BO LIN", "Lin"],
        },
        {
            "url": url("tt0000002"),
            "title": "Quiet Lake",
            "details_release_date": "July 16, 1999",
            "genres": [],
        },
        {"url": url("tt0000004/"), "title": "Short Id", "details_release_date": "2005"},
        {
            "url": url("tt0000005/?r=1"),
            "storyline": LONG_PLOT,
            "imdb_rating": math.nan,
            "imdb_rating_count": 500,
        },
        {
            "url": url("ttt0000005/"),
            "storyline": "",
            "imdb_rating": 6.5,
            "review_rating": 8.0,
            "credit": ["Bo Lin"],
        },
        {
            "url": url("tt0000009/reviews/"),
            "title": "Orbits",
            "details_release_date": " 1971",
            "top_cast": [],
        },
        {
            "url": url("tt0000030/"),
            "title": "No Link",
            "details_release_date": "1/1/2002",
        },
        {
            "url": url("tt0000031/"),
            "title": "The No Linx",
            "details_release_date": "2000",
        },
        {"url": url("tt0000032/"), "title": "No Link", "details_release_date": "2003"},
        {"url": url("tt0000033/"), "title": "Cafe Été", "details_release_date": "1987"},
        {"url": url("tt0000034/"), "title": "Cafe Ete", "details_release_date": "1987"},
        {"url": url("tt0000077/"), "details_release_date": ""},
        {"url": url("tt0000088/"), "title": "Unheard Of"},
        {"url": url("tt0000088/"), "title": "Unheard Of"},
        {"url": url("tt/")},
        {"url": "noslash"},
        {},
    ],
    "page_feed": [
        (
            1,
            at(50),
            make_page_json(
                "tt0000001/",
                title="Newest",
                genres="Drama",
                imdb_rating="N/A",
                popularity=3,
                extra={},
            ),
        ),
        (2, at(10), make_page_json("tt0000001/", title="Older but later")),
        (3, at(20), make_page_json("tt0000002/", title="Tie, lower line")),
        (
            4,
            at(20),
            make_page_json(
                "tt0000002/",
                title=12,
                awards={"won": [1]},
                imdb_rating=7,
                top_cast=["X", None],
                Title="x",
            ),
        ),
        (
            5,
            at(30),
            make_page_json("tt0000005", title="Lost its slash", review_count=1.5),
        ),
        (6, at(30), make_page_json("tt0000500/", title="New page")),
        (7, at(30), json.dumps({"url": "https://films.example/about"})),
        (8, at(30), make_page_json("tt0000004/", title="Cut off")[:-3]),
        (9, at(30), make_page_json("tt0000004/") + " trailing"),
        (10, at(30), json.dumps({"url": 5})),
        (11, at(30), json.dumps({"url": ""})),
        (12, at(30), f"[{make_page_json('tt0000004/')}]"),
        (13, at(30), "null"),
        (14, at(30), None),
    ],
    "movie_vectors": [
        ("1", "emb-b", vector(1.0)),
        ("10", "emb-b", vector(2.0)),
        ("9", "emb-b", vector(1.0)),
        ("2", "emb-b", vector(3.0, 4.0)),
        ("5", "emb-b", vector(0.0, 1.0)),
        ("77", "emb-b", vector(-1.0, 0.0, 0.5)),
        ("4", "emb-a", vector(1.0, 1.0)),
        ("3", "emb-b", vector()),
        ("6", "emb-b", vector(1.0, math.nan)),
        ("71", "emb-b", vector(1.0, None)),
        ("72", "emb-b", vector(math.inf)),
        ("73", "emb-c", [1.0]),
        ("74", "emb-b", None),
    ],
    "questions": [
        DUPLICATE_QUESTION,
        (
            2,
            7,
            at(30),
            "Sad, sad and bored: a film with Bo Lin or ana d ríos?",
            "emb-b",
            vector(0.0, 2.0),
            "person",
        ),
        (
            3,
            7,
            at(60.001),
            "space heist dreams word7 wins",
            "emb-a",
            vector(1.0),
            "keyword",
        ),
        (
            4,
            8,
            at(0),
            "It's like 'Unheard Of', you zonk ZONK movie",
            "emb-b",
            vector(1.0, 0.1),
            None,
        ),
        (5, 8, at(0), "\u3000\x1f\u0085", "emb-b", vector(1.0, 0.11), "title"),
        (6, None, at(5), None, None, None, None),
        (7, 9, at(90), "\u200b", "emb-c", vector(1.0), "off_topic"),
        (8, 9, at(200), " comedy 'the' {context} ", "emb-b", vector(), "genre"),
        (9, 9, at(150), "plot " * 500, None, vector(1.0), None),
        (10, 9, at(175), "'quiet lake (1999)' comedy", "emb-b", vector(-1.0), "title"),
        DUPLICATE_QUESTION,
    ],
    "payload_log": [
        DUPLICATE_EXCHANGE,
        (
            2,
            7,
            at(70),
            "chat",
            2,
            200,
            300,
            request(["en", PII_TEXT], ["en"], ["en", 7], columns=("locale", "query")),
            response(
                f'Relevance: 0.9\r\nrelevance matters\n{url("tt5/")} {url("tt5/")} {url("tt9")}\nMOVIE_ID\n',
                3,
            ),
            [None, "5", "2", "5", "404", "10"],
        ),
        (
            3,
            None,
            at(95),
            "chat",
            None,
            None,
            None,
            request(["'Unheard Of'"], [" "]),
            UNSAFE_RESPONSE,
            None,
        ),
        (
            4,
            8,
            at(100),
            "gone",
            1,
            500,
            5,
            request([None]),
            response(f"{url('tt0000001/')} {url('tt404/')}"),
            [],
        ),
        (5, 8, at(101), "chat", 3, 200, 7, request(), response(), ["1"]),
        (
            6,
            8,
            at(102),
            "chat",
            3,
            200,
            9,
            request(["x"], columns=("prompt",)),
            '{"error": "busy"}',
            ["9", "1"],
        ),
        (
            7,
            8,
            at(103),
            "chat",
            3,
            200,
            9,
            request(["cut"])[:-2],
            response("cut")[:-2],
            ["1"],
        ),
        (
            8,
            8,
            at(-2000),
            "chat",
            3,
            200,
            9,
            request(["x"]) + "}",
            response("x") + " trailing",
            ["1"],
        ),
        (
            9,
            9,
            at(2000),
            "chat",
            3,
            200,
            9,
            request(["{context} $1 \\"]),
            response(None, "second"),
            ["1", "7"],
        ),
        (
            10,
            9,
            at(2001),
            "chat",
            3,
            200,
            9,
            request(["x"], "no list"),
            response({"a": [1]}),
            ["1"],
        ),
        (11, 9, at(2002), "chat", 3, 200, 9, None, "", None),
        (13, 9, at(2002), "chat", 3, 200, 9, request(["x"], None), None, None),
        (12, 9, at(2003), "chat", 3, 200, 9, "[]", '{"predictions": "text"}', None),
        DUPLICATE_EXCHANGE,
    ],
    "feedback": [
        (1, 7, 1, "2", at(0), True),
        (2, 7, 1, "1", at(60), True),
        (3, 7, 1, "1", at(60), False),
        (4, 7, 2, "10", at(69), True),
        (5, 7, 2, "5", at(70), True),
        (6, 8, None, "9", at(1), False),
        (7, 8, 4, "404", at(101), True),
        (8, 8, 404, "1", at(40_000), True),
        (9, 11, 3, "505", at(40_001), False),
        (1, 7, 1, "2", at(0), True),
    ],
    "model_versions": [
        ("chat", 1, epoch_millis_at(100)),
        ("chat", 2, epoch_millis_at(0)),
        ("chat", 3, epoch_millis_at(0)),
        ("idle", 1, 5),
    ],
    "lexicon": [
        *[(term, "stop", None, None) for term in ("i", "the", "a", "or", "or", None)],
        *[(term, "topic", None, None) for term in ("film", "movie", "comedy", "Space")],
        *[(term, "block", None, None) for term in ("zonk", "zonk", "two words")],
        ("loved", "sentiment", 3, None),
        ("loved", "sentiment", 1, None),
        ("sad", "sentiment", -2, None),
        ("bored", "sentiment", None, None),
        ("sad", "mood", None, "Comedy"),
        ("sad", "mood", None, "Drama"),
        ("bored", "mood", None, "Comedy"),
        ("dreams", "mood", None, None),
    ],
}


def write_dataset(output_dir: Path, tables: dict[str, list]) -> None:
    """Write every source table as Parquet; those not in `tables` are empty. Requires an active Spark session."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def write_edge_case_dataset(output_dir: Path) -> None:
    write_dataset(output_dir, TABLES)
