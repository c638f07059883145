"""Small test corpora. All text defined here is synthetic."""

import random

import pyarrow.parquet as pq

from pitchcast.sources.tables import table_path

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key document count label score fingerprint hash ids role pack turn row start end rank gaps tail item template "
    "shingles words hits value owner kind block shard trains slot a.b"
).split()
WIDE_DOCS_SCHEMA = ", ".join(
    [DOCS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
)

_SYLLABLES = "an be ci do el fu ga hi jo ka lu mi no pé ra sü ti vo".split()
_COMMON_WORDS = "the of and to in a is".split()


def generate_prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words, with about a third drawn from a short list of common words."""
    rng, parts = random.Random(seed), []
    for index in range(words):
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 1 / 3 else rare_word
        word = word.capitalize() if index % 11 == 0 else word
        parts.append(
            word + (".\n" if index % 33 == 32 else ". " if index % 11 == 10 else " ")
        )
    return "".join(parts).strip()


def generate_corrupted_text(seed: int, words: int) -> str:
    """Generate prose corrupted in one of four ways, selected by `seed`."""
    tokens = generate_prose(seed, words).split()
    return (
        " ".join(f"{word}$$$" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(tokens[:3] * (words // 3)),
    )[seed % 4]


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with nulls, duplicate rows and ids, and empty, blank, short, non-ASCII and long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "ÉCOLE Straße 東京 😀 x\x1cy\x00z   end"),
        (9006, generate_prose(9006, 60_000)),
        (9007, "z" * 5_000),
        (9008, generate_prose(9008, 80)),
        (9008, generate_prose(9008, 80)),
        (9008, generate_prose(9009, 70)),
        (None, generate_prose(9010, 90)),
        (None, None),
        (-(2**63), generate_prose(9011, 60)),
        (2**63 - 1, generate_prose(9011, 60)),
    ]


def documents(make, rows):
    """Build a `WIDE_DOCS_SCHEMA` DataFrame from (id, text[, source]) tuples. Other columns are null or placeholders."""
    placeholders = dict.fromkeys(CONFLICTING_COLUMNS, "noise")
    return make(
        WIDE_DOCS_SCHEMA,
        [
            placeholders | dict(zip(("doc_id", "text", "source"), row, strict=False))
            for row in rows
        ],
    )


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a stored table as tuples."""
    table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(table[0].to_pylist(), table[1].to_pylist(), strict=True))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls last, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
