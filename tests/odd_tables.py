"""Small input tables in which almost every value is an edge case.

All names, texts and malformed JSON are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.schemas import INPUT_TABLES

DICTIONARY = [
    ("zeta", "Star"),
    ("alpha", "rocket"),
    ("zeta", "moon base"),
    ("alpha", "ROCK"),
    ("it's", "start"),
    ("it's", "été"),
    ("alpha", "rocket"),
    ("phrases only", "red planet dust"),
    ("it's", "moon"),
    ("zeta", "moon"),
    ("alpha", "c++"),
    ("it's", "x-ray"),
    ("zeta", "火星"),
]
DRAFT_DICTIONARY = [
    ("alpha", "moon"),
    ("omega", "star"),
    ("omega", "dust"),
    ("alpha", "big rocket"),
]

GAZETTEER = [
    ("Acme", "ORG"),
    ("Acme", "ORG"),
    ("Acme", "PERSON"),
    ("Acme Space", "ORG"),
    ("Acme-Space", "ORG"),
    ("Acme Space Port", "LOC"),
    ("Space Port", "LOC"),
    ("Port Vela", "GPE"),
    ("Ana Q. Ruiz", "PERSON"),
    ("Ruiz & Bo", "ORG"),
    ("Bo Bo", "PERSON"),
    ("de Øst", "PERSON"),
    ("𐐀𐐨 Labs", "ORG"),
    ("?!", "ORG"),
    ("", "LOC"),
]

LEXICON = [
    ("rocket", "NOUN"),
    ("rocket", "NOUN"),
    ("rocket", "VERB"),
    ("moon", "NOUN"),
    ("base", "NOUN"),
    ("base", "ADJ"),
    ("red", "ADJ"),
    ("planet", "NOUN"),
    ("dust", "NOUN"),
    ("big", "ADJ"),
    ("port", "NOUN"),
    ("été", "NOUN"),
    ("the", "DET"),
    ("", "NOUN"),
]

PHRASES = [
    *(
        "the",
        "The",
        "big",
        "rocket",
        "ROCKETS",
        "rockrocket",
        "restart",
        "starstar",
        "Moon",
    ),
    *(
        "moon, base",
        "honeymoon basement",
        "red planet dust",
        "Red Planet",
        "x-ray",
        "c++",
        "42",
    ),
    *("ÉTÉ", "été", "火星探査", "🚀", "<b>dust</b>", "a\nb", "^", "#", "it's"),
    *(
        "Acme",
        "acme",
        "Acme Space",
        "Acme  Space Port Vela",
        "Ana Q Ruiz & Bo Bo Bo",
        "de Øst",
    ),
    *("𐐀𐐨 Labs", "New Name", "xNew Name Here", "New Name"),
]
NAMES = [
    *(None, "", " ", "Ana", "ana", "Ana ", "ANA", "Bo Li", "Bo  Li", "José", "José"),
    *("O'Neil", "Ｚ", "𐐀"),
]
SITES = [
    None,
    "",
    "Orbit",
    "orbit",
    "Orbit ",
    "Orbit",
    "Orbit",
    "Daily",
    "Ünder",
    "a/b=c",
]
TIMES = [
    *(
        None,
        "",
        "unknown",
        "31/01/2021",
        "2021-02-30T00:00:00Z",
        "T10:00",
        "2019-05-05T01:02:03Z",
    ),
    *("2020-12-31T23:30:00-02:00", "2021-01-01T00:30:00+02:00", "2021-01-01T01:30:00Z"),
    *(
        "2021-01-03T01:30:00Z",
        "2021-01-05T01:30:00.000001Z",
        "2021-01-05",
        "2021-01-06T10:00:00Z",
    ),
    *("2021-02-01T00:00:00.5Z", "2021-03-14T02:30:00", "2021-11-07T08:30:00Z"),
]
MALFORMED_JSON = [
    None,
    "",
    "   ",
    "null",
    "7",
    "[]",
    '[{"id": 1}]',
    '{"id": 1',
    "<html>",
    "{} {}",
]
FETCHED_AT = datetime(2021, 2, 2, 1, 30)


def build(seed: int = 5) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    articles = [_generate_article(rng, article_id) for article_id in range(-2, 118)]
    return {
        "articles": articles,
        "article_feed": _generate_feed(rng, articles),
        "api_pages": [_page(rng, page_no) for page_no in rng.sample(range(200), 70)],
        "landing_lines": [_generate_line(rng, line_no) for line_no in range(60)],
        "author_keys": _rows(
            ("id_autor", "author_name"), [(3, "Ana"), (9, "Ana"), (4, "Gone"), (-1, "")]
        ),
        "article_labels": [
            {
                "article_id": article_id,
                "editor_category": rng.choice(
                    [None, "", "alpha", "zeta", "zeta", "other"]
                ),
                "holdout": rng.random() < 0.2,
            }
            for article_id in range(0, 130, 3)
        ],
        "summary_annotations": [
            _generate_annotation(rng, article) for article in articles[::2]
        ],
        "category_keywords": build_dictionary_rows(DICTIONARY),
        "draft_keywords": build_dictionary_rows(DRAFT_DICTIONARY),
        "gazetteer": _rows(("entity", "label"), GAZETTEER),
        "lexicon": _rows(("word", "pos"), LEXICON),
    }


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write every input table as Parquet; any missing from `tables` are written empty."""
    for name, ddl in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build_dictionary_rows(entries: list[tuple[str, str]]) -> list[dict]:
    """Number the entries in order and return them reversed, since row order must not matter."""
    numbered = [(10 * index, *entry) for index, entry in enumerate(entries)]
    return _rows(("entry_no", "category", "keyword"), numbered[::-1])


def _rows(columns, values) -> list[dict]:
    return [dict(zip(columns, row, strict=True)) for row in values]


def _generate_article(rng: random.Random, article_id: int) -> dict:
    text = " ".join(rng.choices(PHRASES, k=rng.choice([1, 3, 8, 15])))
    names = rng.choices(
        [*NAMES, f"Solo {article_id}", f"Pair {article_id // 2}"], k=rng.randint(1, 4)
    )
    authors = [{"name": name} for name in names]
    return {
        "id": article_id,
        "title": rng.choice(
            [None, "", "Title", 'A "quoted" \\ title', f"No. {article_id}"]
        ),
        "summary": rng.choice([None, "", " ", "Acme big moon rocket", *[text] * 10]),
        "news_site": rng.choice(SITES),
        "published_at": rng.choice(TIMES),
        "updated_at": rng.choice(TIMES),
        "type": "article",
        "authors": rng.choice([None, [], [None], [None, *authors], *[authors] * 6]),
    }


def _generate_feed(rng: random.Random, articles: list[dict]) -> list[dict]:
    rows = []
    for delivery_no in range(90):
        existing_article = rng.choice(articles[:20])
        article = rng.choice(
            [
                existing_article,
                existing_article | {"updated_at": rng.choice(TIMES)},
                _generate_article(rng, existing_article["id"]),
                _generate_article(rng, 7),
                _generate_article(rng, rng.randrange(200, 215)),
            ]
        )
        delivery_metadata = {
            "delivery_no": delivery_no,
            "load_no": rng.choice([1, 2, 10]),
            "fetched_at": FETCHED_AT + timedelta(microseconds=rng.randrange(2)),
        }
        rows += [delivery_metadata | article] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_record(rng: random.Random) -> dict:
    record = _generate_article(rng, rng.randrange(40)) | {
        "url": "https://news.example/a",
        "featured": rng.choice([True, False, None]),
        "launches": rng.choice(
            [None, [], [{"launch_id": "x", "provider": None}, None]]
        ),
        "score": rng.choice([1, 2.5, None]),
        "Extra": rng.choice([{"deep": [[1], []]}, {"deep": None}, {}]),
        "mixed": rng.choice([{"hidden": 1}, "text", [1]]),
    }
    del record["type"]
    if rng.random() < 0.2:
        record["id"] = rng.choice([None, "7", 7.0, True, [7]])
    if rng.random() < 0.3:
        del record[rng.choice(list(record))]
    return record


def _page(rng: random.Random, page_no: int) -> dict:
    results = [
        rng.choice([None, 3, *[_generate_record(rng)] * 12])
        for _ in range(rng.randrange(6))
    ]
    body = json.dumps(
        {"count": 99, "results": results}, ensure_ascii=rng.random() < 0.5
    )
    invalid_bodies = [
        *MALFORMED_JSON,
        body[:-1],
        f"{body}]",
        '{"results": null}',
        '{"results": "[]"}',
    ]
    return {
        "page_no": page_no,
        "endpoint": rng.choice(["articles", "articles", "blogs", "reports"]),
        "page_limit": rng.choice([5, 5, 5, 120]),
        "page_offset": rng.choice([0, 3, 5, 20]),
        "fetched_at": FETCHED_AT,
        "status": rng.choice([None, 429, 429, 500, *[200] * 8]),
        "body": body if rng.random() < 0.75 else rng.choice(invalid_bodies),
    }


def _generate_line(rng: random.Random, line_no: int) -> dict:
    load_no = rng.choice([1, 2, 10])
    record = _generate_record(rng) | {"type": "article", f"only_{load_no}": None}
    record["blanks"] = [None] if line_no % 20 == 10 else []
    if rng.random() < 0.15:
        record["authors"] = rng.choice(["Ana", {"name": "Ana"}, 1])
    line = json.dumps(record)
    line = line if rng.random() < 0.8 else rng.choice([*MALFORMED_JSON, f"{line} x"])
    return {"line_no": line_no, "load_no": load_no, "line": line}


def _generate_annotation(rng: random.Random, article: dict) -> dict:
    summary = article["summary"] or ""
    tag_by_text = {
        "Acme Space": "ORG",
        "de Øst": "PERSON",
        "rocket": "NOUN",
        "big": "ADJ",
    }
    spans = [
        {
            "char_start": summary.index(text),
            "char_end": summary.index(text) + len(text),
            "tag": tag,
        }
        for text, tag in tag_by_text.items()
        if text in summary
    ]
    invalid_spans = [
        None,
        {"char_start": None, "char_end": 2, "tag": "ORG"},
        {"char_start": -1, "char_end": 10_000, "tag": "LOC"},
    ]
    return {
        "article_id": article["id"],
        "holdout": rng.random() < 0.2,
        "spans": rng.choice([None, spans + invalid_spans, spans, spans, spans]),
    }
