"""A small corpus of edge cases. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOC_SCHEMA = "doc_id bigint, text string"
INSULTS = ["blockhead", "nitwit", "dolt"]

# Column names used by the operators that could collide with input columns.
CONFLICTING_COLUMNS = (
    "version found matches words position gram template spans score features lot host path rule "
    "verdict suffix payload original measures kept rank phrase start end length offset piece ids "
    "digest first count shingles representative component_id n_words row lane sequence_id"
).split()

_SYLLABLES = "ka lo mi ten sur ba é nö ri on st the qu al".split()
_TEXT, _NUMBER = pa.string(), pa.int64()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    delimited_words = (
        word + rng.choices([" ", ", ", ".\n"], [16, 2, 1])[0] for word in words
    )
    return "".join(delimited_words).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(24):x}"
    return " ".join(words)


def generate_random_texts(
    seed: int, parts: list[str], count: int, max_parts: int
) -> list[str]:
    """Generate ``count`` texts, each concatenating up to ``max_parts`` randomly chosen parts."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]


def write_corpus(output_dir: Path, empty: bool = False) -> Path:
    item_texts = [
        generate_prose(900, 30),
        "Three short WORDS",
        None,
        "?!",
        generate_prose(901, 12),
    ]
    items = list(zip([10, 9, 2, 3, 10], item_texts))
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "İ K \u212a \U0001f600\u00a0x\u2028y\x00z <|endoftext|>  <|endoftext|>\n\n it's",
        generate_prose(1, 30_000),
        "ha " * 5_000,
        "é" * 3_000,
        *[generate_prose(2, 150)] * 3,
        *(
            apply_random_edits(generate_prose(2, 150), seed, seed)
            for seed in range(1, 8)
        ),
        *(
            f"{generate_prose(seed, 60)} {generate_prose(3, 70)} {generate_prose(-seed - 50, 20)}"
            for seed in range(10, 14)
        ),
        f"{generate_prose(4, 60)} {items[0][1].upper()} three, short; words {items[4][1]}",
        f"{generate_prose(5, 80)} {items[0][1][20:]}",
        f"{generate_prose(6, 80)}\nReleased under the MIT License.\nCC BY-NC cc by nc\nCC BY-NC cc by nc",
        f"{generate_prose(7, 80)} é\U0001f600 a@b.example 4111 1111 1111 1111, +1 (202) 555-0143 1.2.3.4",
        *(
            f"{generate_prose(seed, 70)} {INSULTS[seed % 3] * (seed % 4 == 0)}"
            for seed in range(100, 160)
        ),
    ]
    documents = [
        (7 * n - 20, text, None, "web", len(text or "")) for n, text in enumerate(texts)
    ]
    labels = [
        (doc_id, 1, int(any(insult in text for insult in INSULTS)))
        for doc_id, text, *_ in documents[1:]
    ] + [(documents[0][0], None, None)]
    urls = [
        None,
        "",
        "no scheme",
        "http://example.org",
        "HTTP://WWW.Example.ORG/en/17?x=1#top",
        "http://badexample.org/es/",
        "http://example.org/es/a://b",
        "https://org/",
        "https://example.org:80/es/",
        "https://shop.example.com/de/ü\r\nWARC-Type: x",
        "https://example.com?/fr/",
        "https://example.com/fr/" + "9" * 20_000,
    ]
    html = [None, "", *["x" * 99] * 2, *["é" * 50] * 3, "\r\n\r\nWARC/1.1", texts[6]]
    pages = [(5 - n, url, html[n % len(html)]) for n, url in enumerate(urls)]
    document_types = dict(
        doc_id=_NUMBER, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_NUMBER
    )
    tables = {
        "documents": (document_types, documents),
        "benchmark": (
            dict(item_id=_NUMBER, text=_TEXT),
            [*items, items[0], (None, "one")],
        ),
        "labels": (dict(doc_id=_NUMBER, quality=_NUMBER, toxic=_NUMBER), labels),
        "pages": (dict(page_id=_NUMBER, url=_TEXT, html=_TEXT), pages),
    }
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "?")
    for name, (column_types, rows) in tables.items():
        records = [
            dict(zip(column_types, row)) | extra_columns for row in rows if not empty
        ]
        schema = pa.schema(column_types | dict.fromkeys(CONFLICTING_COLUMNS, _TEXT))
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
