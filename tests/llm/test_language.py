"""Each language signal determines the result when stronger signals are missing. All pages and URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import avg, col, concat, format_string, left, lit, when

from nestegg.llm.inputs import PAGES, read_documents
from nestegg.llm.language import (
    MAX_LANGUAGES,
    UNDETERMINED,
    identify_languages,
    train_text_model,
)
from tests.llm.samples import create_df, with_clashing_columns

TEXTS_BY_LANGUAGE = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft nicht zurück",
    "en": "the quick brown fox jumps over the lazy dog and then walks through the woods",
    "fr": "le renard brun rapide saute par dessus le chien paresseux et il ne revient jamais",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TEXTS_BY_LANGUAGE.items(),
        *TEXTS_BY_LANGUAGE.items(),
        (None, "no label"),
        ("en", None),
        ("en", ""),
    ]
    return train_text_model(
        with_clashing_columns(create_df(spark, LABELLED_SCHEMA, rows), "bucket")
    )


def test_combines_language_signals(any_session, model):
    background_pages = [
        *[("http://en.big.test/", f'<html lang="en">{TEXTS_BY_LANGUAGE["en"]}')] * 120,
        *[("http://fr.big.test/", f'<html lang="fr">{TEXTS_BY_LANGUAGE["fr"]}')] * 20,
        *[("http://www.klein.test/", f'<html lang="de">{TEXTS_BY_LANGUAGE["de"]}')]
        * 20,
    ]
    cases = [
        (
            "http://en.big.test/",
            f"<html lang=en><script>{TEXTS_BY_LANGUAGE['en'] * 9}</script>{TEXTS_BY_LANGUAGE['de'] * 5_000}",
            "de",
        ),
        (None, "<html class='a' LANG='FR-ca'>123", "fr"),
        (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        ("https://user@FR.big.test:8080/x", None, "fr"),
        (
            "http://neu.klein.test/",
            "<html lang=xx><!-- never closed " + TEXTS_BY_LANGUAGE["fr"],
            "de",
        ),
        ("http://unseen.example.fr/", "", "fr"),
        ("no address", "<" * 100_000, "en"),
        (None, None, "en"),
    ]
    rows = [
        *((None, *page) for page in background_pages),
        *((page_id, url, html) for page_id, (url, html, _) in enumerate(cases)),
    ]
    pages = with_clashing_columns(
        create_df(any_session, PAGES.ddl, rows), "host", "text", "lang", "votes"
    )
    results = identify_languages(pages, model).collect()
    assert len(results) == len(rows) and all(
        1 / 3 < row.confidence <= 1 for row in results
    )
    predictions = sorted(
        (row.page_id, row.text_lang, row.lang)
        for row in results
        if row.page_id is not None
    )
    assert predictions == [
        (page_id, None if page_id else "de", lang)
        for page_id, (_, _, lang) in enumerate(cases)
    ]


def test_tie_resolves_to_first_language(spark, model):
    (row,) = identify_languages(
        create_df(spark, PAGES.ddl, [(1, None, None)]), model
    ).collect()
    assert (row.lang, row.confidence) == ("de", pytest.approx(1 / 3))


def test_context_improves_held_out_accuracy_on_short_texts(spark, data_dir):
    docs = read_documents(spark, data_dir / "sf0.01")
    is_held_out = col("doc_id") % 2 == 1
    declared_lang = when(col("doc_id") % 10 == 1, "en").otherwise(col("lang"))

    def build_pages(id_offset: int, max_chars: int):
        url = format_string("http://h%d.site-%s.test/", col("doc_id") % 7, "lang")
        html = concat(
            format_string('<html lang="%s">', declared_lang),
            left("text", lit(max_chars)),
        )
        return docs.filter(is_held_out).select(
            id_offset + col("doc_id"), url, html, "lang", lit(max_chars)
        )

    held_out_df = (
        build_pages(0, 2)
        .union(build_pages(10**6, 10**6))
        .toDF(*PAGES.columns, "truth", "characters")
    )
    predictions_df = identify_languages(
        held_out_df, train_text_model(docs.filter(~is_held_out))
    ).join(held_out_df, "page_id")
    accuracy_exprs = [
        avg(col(name).eqNullSafe(col("truth")).cast("int"))
        for name in ("text_lang", "lang")
    ]
    accuracy_by_length = sorted(
        predictions_df.groupBy("characters").agg(*accuracy_exprs).collect()
    )
    (_, short_text_only, short_combined), (_, full_text_only, full_combined) = (
        accuracy_by_length
    )
    assert (
        short_text_only < 0.95 < short_combined
        and 0.97 < full_text_only <= full_combined
    )


def test_handles_empty_pages_or_training_data(spark, model):
    assert identify_languages(create_df(spark, PAGES.ddl, []), model).collect() == []
    empty_model = train_text_model(create_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(
            create_df(spark, PAGES.ddl, [(1, None, "text")]), empty_model
        )
        .first()
        .lang
        == UNDETERMINED
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_text_model(
            create_df(
                spark,
                LABELLED_SCHEMA,
                [(f"l{i}", "text") for i in range(MAX_LANGUAGES + 1)],
            )
        )
