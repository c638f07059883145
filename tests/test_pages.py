"""Tests for page parsing. All pages, including malformed ones, are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

from pitchcast.runtime import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING
from pitchcast.sources.pages import extract_documents, get_latest_pages, with_page_keys
from tests.samples import make_page_row, script
from tests.support import collect_sorted_rows

ESCAPE = "\\"


def extract_payloads(make, htmls):
    pages = [
        {"fetch_id": fetch_id, "url": "x/league/A/2015", "html": html}
        for fetch_id, html in enumerate(htmls)
    ]
    documents = extract_documents(make("site_pages", pages))
    return [
        row[1:]
        for row in collect_sorted_rows(documents, "fetch_id", "status", "payload")
    ]


def test_parses_document_kind_and_key_from_url(make):
    expected = {
        "https://h/league/La_Liga/2015": ("matches", "La_Liga/2015"),
        "h/x/league/a%20b/007/?q=/match/1#f": ("matches", "a%20b/007"),
        "h/league/match/5": ("matches", "match/5"),
        "h/match/99999999999999999999#x": ("shots", "99999999999999999999"),
        "h/team/3?next=/match/1": (None, None),
        "h/Match/1": (None, None),
        "h/match/1x": (None, None),
        "h/match/1\n": (None, None),
        "h/league//2015": (None, None),
    }
    actual = with_page_keys(make("url string", [(url,) for url in expected]))
    assert {url: (kind, key) for url, kind, key in actual.collect()} == expected


def test_decodes_escapes_once_and_collapses_whitespace(make):
    payloads = {
        r"\x5B\x22caf\xE9 %41+&amp;\x22\x5D": '["café %41+&amp;"]',
        r"[\x22\x5Cn\x22]": r'["\n"]',
        ' [ 1,\n\t2,\\n\\x20"a   b"]\n': ' [ 1, 2, "a b"] ',
        r'["\\\\x41", "it\'s"]': r'["\\x41", ' + '"it\'s"]',
        f'["Жук 😀", "{ESCAPE}ud83d{ESCAPE}ude00"]': '["Жук 😀", "😀"]',
        "[]": "[]",
    }
    actual = extract_payloads(
        make, [script("datesData", literal) for literal in payloads]
    )
    assert actual == [("ok", payload) for payload in payloads.values()]


def test_rejects_payloads_that_are_not_a_single_json_array(make):
    literals = [
        "",
        "{}",
        "[1,]",
        "[1] 2",
        "[1]]",
        "[NaN]",
        "[01]",
        r"[\x2",
        r'["\x01"]',
        "[" * 100_000,
    ]
    literals.append(f'["{ESCAPE}ud83d"]')
    assert set(
        extract_payloads(make, [script("datesData", literal) for literal in literals])
    ) == {("bad_json", None)}


def test_extracts_only_complete_assignments_inside_script_tags(make):
    outside_script = "<script></script><p>var datesData = JSON.parse('[0]')</p>"
    truncated_script = "<script>var datesData = JSON.parse('[1"
    no_data_pages = [
        None,
        "",
        outside_script,
        truncated_script,
        script("shotsData", "[]"),
        script("datesdata", "[]"),
    ]
    assert set(extract_payloads(make, no_data_pages)) == {("no_data", None)}
    assert extract_payloads(
        make, [outside_script + script("datesData", "[1]") + script("datesData", "[2]")]
    ) == [("ok", "[1]")]


def test_large_page_is_not_truncated(make):
    literal = "[" + "1," * 1_000_000 + "2]"
    assert extract_payloads(make, ["<p>" * 500_000 + script("datesData", literal)]) == [
        ("ok", literal)
    ]


def test_keeps_latest_fetch_and_breaks_ties_by_largest_id(make):
    fetches = [
        make_page_row(9, "match/1", {}, hour=1),
        *2 * [make_page_row(3, "match/1", {}, hour=2)],
        make_page_row(2, "match/1", {}, hour=2),
    ]
    assert collect_sorted_rows(
        get_latest_pages(make("site_pages", fetches), "url"), "fetch_id"
    ) == [(3,)]


def test_decoder_arrow_batch_size_is_bounded(spark, monkeypatch):
    original_arrow_udf = F.arrow_udf

    def make_size_checked_udf(decode, result_type):
        def decode_with_size_check(kinds: pa.Array, literals: pa.Array) -> pa.Array:
            if literals.nbytes > 5 << 20:
                raise MemoryError(f"A batch of {literals.nbytes} bytes")
            return decode(kinds, literals)

        return original_arrow_udf(decode_with_size_check, result_type)

    monkeypatch.setattr(F, "arrow_udf", make_size_checked_udf)
    html = F.replace(
        F.lit(script("datesData", '["@"]')), F.lit("@"), F.expr("rpad(id, 100000, 'x')")
    )
    pages = spark.range(0, 120, 1, 1).select(
        F.lit("x/league/A/2015").alias("url"), html.alias("html")
    )
    assert (
        collect_sorted_rows(
            extract_documents(pages).selectExpr("status", "length(payload)")
        )
        == [("ok", 100_004)] * 120
    )


def test_preserves_session_configured_arrow_batch_size(spark, make):
    spark.conf.set(ARROW_BATCH_SETTING, "123456789")
    try:
        extract_documents(make("site_pages", []))
        assert spark.conf.get(ARROW_BATCH_SETTING) == "123456789"
    finally:
        spark.conf.unset(ARROW_BATCH_SETTING)
    extract_documents(make("site_pages", []))
    assert spark.conf.get(ARROW_BATCH_SETTING) == str(ARROW_BATCH_BYTES)
