import pytest

from daytally.llm.license_templates import NOTICES, LicenseTemplate
from daytally.llm.licenses import find_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOC_SCHEMA, generate_prose

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def test_detects_edited_notices_and_ignores_fragments(frame):
    reworded = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("hereby ", "")
        .replace("person", "good and kind person")
    )
    texts = {
        "mit": f"{generate_prose(1, 40)} {reworded.upper()} {generate_prose(2, 40)}",
        "gpl-2": NOTICE_TEXT_BY_LABEL["gpl-2"].replace(" ", "\n * "),
        "bsd,isc": f"{NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['isc']}",
        "": f"{NOTICE_TEXT_BY_LABEL['mit'][:60]} {generate_prose(3, 50)} {NOTICE_TEXT_BY_LABEL['mit'][-60:]} cc by or nc",
    }
    result = find_licenses(frame(DOC_SCHEMA, enumerate(texts.values())))
    assert_same_rows(
        result.selectExpr("doc_id", "array_join(labels, ',')"), enumerate(texts)
    )


def test_similarity_counts_word_edits_across_merged_diagonals(frame):
    template = LicenseTemplate("x", "a b c d e f g h i j k l m n o p q r s t", 0.7)
    texts = [
        "z z a b c d NEW e f g h j k l m n OTHER p q r s t z",
        f"{template.text} {template.text}",
        "k l m n o p q r s t a b c d e f g h i j",
    ]
    result = find_licenses(frame(DOC_SCHEMA, enumerate(texts)), [template])
    assert_same_rows(
        result.selectExpr("doc_id", "inline(spans)").drop("template", "label"),
        [(0, 2, 22, 0.85), (1, 0, 20, 1.0), (1, 20, 40, 1.0)],
    )


def test_single_gap_is_limited_only_by_similarity_threshold(frame):
    words = NOTICE_TEXT_BY_LABEL["mit"].split()
    shorter = [(-n, " ".join(words[:12] + words[12 + n :])) for n in range(1, 10)]
    longer = [
        (n, " ".join(words[:15] + ["extra"] * n + words[15:])) for n in range(1, 12)
    ]
    spans = find_licenses(frame(DOC_SCHEMA, shorter + longer)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_same_rows(
        spans.select("doc_id", "label", "first_word", "end_word"),
        [(n, "mit", 0, len(words) + n) for n in range(-7, 10) if n],
    )


def test_nearby_spurious_matches_do_not_affect_notice_span(frame):
    shortened = NOTICE_TEXT_BY_LABEL["apache-2"].replace("this file ", "")
    texts = [
        f"{NOTICE_TEXT_BY_LABEL['mit']} and so to deal in the Software",
        f"{shortened} {shortened}",
    ]
    result = find_licenses(frame(DOC_SCHEMA, enumerate(texts)), NOTICES)
    assert_same_rows(
        result.selectExpr("doc_id", "inline(spans)").select(
            "doc_id", "first_word", "end_word"
        ),
        [(0, 0, 29), (1, 0, 29), (1, 29, 58)],
    )


def test_deduplicates_rows_without_merging_texts_with_same_id(frame):
    docs = frame(
        DOC_SCHEMA,
        [(1, "cc by nc"), (1, "cc by nc"), (1, None), (None, "cc by nc " * 5000)],
    )
    result = find_licenses(docs).selectExpr("doc_id", "n_words", "size(spans)", "score")
    assert_same_rows(
        result, [(1, 3, 1, 1.0), (1, 0, 0, 0.0), (None, 15_000, 5000, 1.0)]
    )


def test_rejects_template_too_short_to_match(frame):
    with pytest.raises(ValueError, match="templates need"):
        find_licenses(frame(DOC_SCHEMA, []), [LicenseTemplate("x", "public domain")])
