"""Small test corpora. All texts, URLs and licence notices are synthetic."""

import os
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "str"}),
}
# Names that collide with the operators' intermediate or output columns.
COLLIDING_COLUMNS = """
    row id_hash content_hash _salt _pieces words length start end offset piece ids serial group
    fingerprint root place first host kept n_words n_bytes spans removed score labels rank draw
    address bytes slot bucket content payload file held_out a.b
""".split()
SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ra", "té", "vo", "zh", "qu", "Ba", "Dü"]


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_edge_case_tables():
    passage = generate_text("passage", 90)
    item = generate_text("item", 25)
    article = generate_text("article", 900)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "12 345 ... !!!",
        "a\x00b\x1fc\x85d\xa0e　f İSTANBUL KELVIN ΟΔΟΣ \U0001f600",
        "z" * 5000,
        "漢字" * 900,
        "ab cd " * 300,
        generate_text("long", 30_000) + " " + item,
        generate_text(1, 60) + " " + passage + " " + generate_text(2, 60),
        passage + "\n" + generate_text(3, 200),
        generate_text(4, 50) + ", " + item.replace(" ", " -- ").replace("k", "K") + "!",
        generate_text(5, 40) + " TINY, item " + generate_text(6, 5),
        article,
        article.replace("k", "K"),
        article + " more",
        "\n".join(
            [
                generate_text(7, 9),
                " ",
                generate_text(8, 30),
                " ",
                generate_text(7, 9),
                generate_text(7, 9) + "\r",
            ]
        ),
        generate_text(9, 40).replace(" ", " | "),
        generate_text(10, 40).upper(),
        generate_text(11, 30)
        + "\nUnder the MIT-license; CC BY-NC cc by nc\nSPDX-License-Identifier: ISC",
        generate_text(12, 30) + " it's <|endoftext|>  \n\n x",
    ]
    documents = [
        (n, text, ["xx", "yy"][n % 2], f"s{n % 3}", 0) for n, text in enumerate(texts)
    ]
    documents += [(100, generate_text("thrice", 120), "xx", "big", 1)] * 3
    documents += [
        (101, generate_text(f"same id {n}", 70), "yy", "big", 2) for n in range(2)
    ]
    documents += [
        (None, generate_text(f"no id {n}", 70), None, None, None) for n in (0, 1, 1)
    ]
    documents += [(None, article, "xx", "big", 3), (-(2**63), None, None, None, None)]
    documents += [
        (2**63 - 1, generate_text("last", 30), "xx", "HTTP://www.Big/x", 4),
        (None,) * 5,
    ]
    warc_like_html = (
        "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00\U0001f600</p>"
    )
    pages = [
        (1, "http://a.example/1", warc_like_html),
        (7, "http://a.example/line\r\nbreak \xe9", warc_like_html),
        (3, None, warc_like_html),
        (3, None, warc_like_html),
        (None, "http://a.example/no-id", warc_like_html),
        (4, "", None),
        (5, "http://a.example/5", ""),
        (8, "http://a.example/tie", "tie"),
        (8, "http://a.example/tie", "tie"),
        (None, None, "only nameless"),
        (9, "http://a.example/long", generate_text("page", 200_000)),
    ]
    benchmark = [
        (9, item),
        (10, item),
        (10, item),
        (2, "Tiny item"),
        (3, None),
        (4, "?!"),
    ]
    benchmark += [
        (None, generate_text(3, 12)),
        (5, "one"),
        (6, "kelvin"),
        (7, generate_text("unused", 40)),
    ]
    return {"documents": documents, "pages": pages, "benchmark": benchmark}


def write(folder, tables):
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        for col_name in COLLIDING_COLUMNS:
            table = table.append_column(
                col_name, pa.array([col_name] * len(rows), pa.string())
            )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def read_rows(folder, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def row_counts(df, *columns):
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name, schema in SCHEMAS.items():
            table = connection.read_parquet(f"{folder}/{name}.parquet")
            table.select(*schema.names).create_view(name)
        return connection.sql(sql).to_arrow_table()
