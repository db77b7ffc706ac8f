"""Tests for benchmark decontamination and PII redaction.

All questions, people, addresses and card numbers here are synthetic.
"""

import math
import random
import re
from collections import Counter

from tests.builders import collect_row_counts, make_df
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from topicmill.llm.cleaning.decontamination import (
    detect_contamination,
    drop_contaminated,
)
from topicmill.llm.cleaning.sanitising import DisclosurePolicy, sanitise

QUESTION = (
    "Ann gives Bob 3 kg of the apples, and Bob then sells them at $2.50 for each of the bags "
    "that he can fill. How much does he earn?"
)
SHORT_QUESTION = "which metal is liquid when cold"
SLOT_HEAVY_TEXT = "Oslo 1, Rome 2, Bern 3, Riga 4, Kyiv 5, Baku 6"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, SLOT_HEAVY_TEXT),
    (4, "the of"),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [(7, QUESTION), (None, generate_prose("item without an id", 20))]


def _make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id BIGINT, text STRING")


def _fill_question_template(*values):
    return (
        "{} gives {} {} of the apples, and {} then sells them at {} for each of the bags "
        "that he can fill. How much does he earn?"
    ).format(*values)


def test_detects_verbatim_and_consistently_reparameterised_items(
    spark, without_broadcasts
):
    cases = [
        (QUESTION, [1, 7], False),
        (QUESTION.upper(), [1, 7], False),
        (QUESTION.lower().replace(",", " -\n"), [1, 7], False),
        (
            _fill_question_template("Eve Li", "Tom", "twelve pounds", "Tom", "€1,200"),
            [1, 7],
            True,
        ),
        (SHORT_QUESTION, [2], False),
        (SLOT_HEAVY_TEXT, [3], False),
        (generate_prose("item without an id", 20), [None], False),
        ("Eve gives Tom 7 lb of the apples, and Tom then sells them at", [1, 7], True),
        ("Eve gives Tom 7 lb of the apples, and Eve then sells them at", [], False),
        ("Eve gives Tom 7 lb of the apples, and Joe then sells them at", [], False),
        ("Eve gives Tom 7 of the pears, and Tom then sells them at", [], False),
        ("Lima 9, Doha 8, Suva 7, Apia 6, Male 5, Dili 4", [], False),
        ("which metal is liquid, asks the of", [], False),
    ]
    rows = [
        (n, f"{generate_prose(n)} {text} {generate_prose(-n, 30).lower()}")
        for n, (text, *_) in enumerate(cases)
    ]
    results = sorted(
        detect_contamination(
            documents(spark, rows), _make_benchmark_df(spark)
        ).collect()
    )
    actual = [(row.item_ids, row.reparameterised_windows > 0) for row in results]
    assert actual == [case[1:] for case in cases]
    assert all(row.contaminated == bool(row.item_ids) for row in results)


def _collect_contamination(spark, texts, items):
    result_df = detect_contamination(
        documents(spark, enumerate(texts)), _make_benchmark_df(spark, items)
    )
    return [tuple(row)[2:] for row in sorted(result_df.collect())]


def test_reports_all_matching_items_and_counts_shared_windows_once(spark):
    reparameterised = _fill_question_template("Eve", "Tom", "7 lb", "Tom", "$4")
    suffix = "for each of the bags that he can fill. How much does he earn?"
    items = [
        (1, QUESTION),
        (2, QUESTION),
        (3, suffix),
        (4, reparameterised),
        (5, SHORT_QUESTION),
    ]
    assert _collect_contamination(spark, [QUESTION], items) == [(21, 0, [1, 2, 3, 4])]


def test_slot_heavy_items_require_full_template_match(spark):
    items = [
        (1, "Tom drives 60 miles in 2 hours. Find his speed."),
        (2, "What is 15% of 80 dollars?"),
        (3, "Add 1 kg, 2 kg, 3 kg and 4 kg to 5 kg, 6 kg or 7 kg."),
    ]
    cases = {
        "so: Eve drives 90 km in 3 hours. Find his speed. now": (0, 1, [1]),
        "What is 20% of 50 euros?": (0, 1, [2]),
        "What is 20% of 20 euros?": (0, 0, []),
        "What is 20% off 50 euros?": (0, 0, []),
        "Add 11 g, 12 g, 13 g and 14 g to 15 g, 16 g or 17 g.": (0, 9, [3]),
        "Add 11 g, 12 g, 13 g and 14 g to 15 g of flour.": (0, 0, []),
    }
    assert _collect_contamination(spark, cases, items) == list(cases.values())


def test_each_word_of_a_name_counts_towards_min_item_length(spark):
    title_question = "Who wrote The Old Man And The Sea?"
    cases = {
        title_question: (1, 0, [1]),
        title_question.lower(): (1, 0, [1]),
        "Pub Quiz Who wrote The Old Man\nAnd The Sea Answer Below": (1, 0, [1]),
        f"{title_question} {QUESTION}": (22, 0, [1, 3]),
        "Who wrote The Lord Of The Rings?": (0, 0, []),
        "Who wrote Moby Dick?": (0, 0, []),
    }
    items = [(1, title_question), (2, "Who wrote Moby Dick?"), (3, QUESTION)]
    assert _collect_contamination(spark, cases, items) == list(cases.values())


def test_decontamination_handles_edge_case_rows(spark):
    contaminated_rows = [
        (None, QUESTION),
        (22, QUESTION),
        *[(40, f"{generate_prose(1, 90_000)} {QUESTION}")] * 2,
    ]
    docs = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    result_df = detect_contamination(docs, _make_benchmark_df(spark)).select(
        "doc_id", "verbatim_windows"
    )
    expected = [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (doc_id, 21) for doc_id, _ in contaminated_rows
    ]
    assert collect_row_counts(result_df) == Counter(expected)
    assert collect_row_counts(
        drop_contaminated(docs, _make_benchmark_df(spark))
    ) == collect_row_counts(documents(spark, EDGE_CASE_ROWS))


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), _make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def _get_pii_spans(row):
    return [
        (span.kind, span.start, span.end) for span in row.spans if span.kind != "term"
    ]


def test_pii_spans_match_reference_implementation(spark):
    fragments = [
        *"@.+- (),é😀\n_a",
        "x@y.zz",
        "1.2.3.4",
        "255",
        "256",
        "0" * 12,
        ".1",
        "b.c",
        "12",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0000",
        "+44",
        "99999999999",
    ]
    rng = random.Random(7)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(4000)]
    results = sorted(sanitise(documents(spark, enumerate(texts))).collect())
    assert len({span.kind for row in results for span in row.spans}) >= 4
    assert [
        t
        for t, row in zip(texts, results)
        if _get_pii_spans(row) != plain.find_pii_spans(t)
    ] == []


def test_redacts_terms_that_disclose_an_identifier(spark, without_broadcasts):
    pii_texts = [
        f"{generate_prose(n)} Write to Zyxwell Kalomiqq, ﻿😀 zw@mail.test or the desk. {generate_prose(-n)} ZYXWELL!"
        for n in range(1, 5)
    ]
    background_texts = [
        f"{generate_prose(n)} Write to or the desk." for n in range(5, 300)
    ]
    rare_email_text = f"Quibble is at q@mail.test. {generate_prose(0)}"
    texts = [*pii_texts, rare_email_text, rare_email_text, "Quibble", *background_texts]
    results = sorted(
        sanitise(
            documents(spark, enumerate(texts)), DisclosurePolicy(min_texts=2)
        ).collect()
    )
    for text, row in zip(pii_texts, results):
        expected = [
            ("Zyxwell", "term", "[removed]"),
            ("Kalomiqq", "term", "Kal*"),
            ("zw@mail.test", "email", "[email]"),
            ("ZYXWELL", "term", "[removed]"),
            # This word appears only in two of the PII texts, far from the email address.
            *[
                (word, "term", f"{word[:3]}*")
                for word in re.findall(r"(?i)\bsatikapa\b", text)
            ],
        ]
        expected.sort(key=lambda span: text.index(span[0]))
        assert [
            (text[s.start : s.end], s.kind, s.replacement) for s in row.spans
        ] == expected
        assert "Write to [removed] Kal*, ﻿😀 [email] or the desk." in row.text
    for text, row in zip(texts[4:], results[4:], strict=True):
        assert row.text == text.replace("q@mail.test", "[email]")


def test_redacted_terms_match_reference_pmi_calculation(spark):
    texts = [generate_prose(n, 60) for n in range(150)]
    texts += [
        f"{generate_prose(n, 36)} u{n % 25}@mail.test {generate_prose(-n, 36)}"
        for n in range(150, 190)
    ]
    terms_by_doc = [re.findall(r"\w+", text.lower()) for text in texts]
    term_doc_counts = Counter(term for terms in terms_by_doc for term in set(terms))
    # Each email address splits into three terms, with 36 terms before it and 36 after it.
    mentions = [(terms[36], {*terms[:36], *terms[39:]}) for terms in terms_by_doc[150:]]
    entity_doc_counts = Counter(entity for entity, _ in mentions)
    cooccurrences = Counter(
        (entity, term) for entity, context in mentions for term in context
    )

    def discloses(entity, term):
        prior = entity_doc_counts[entity] / len(texts)
        return math.log(
            cooccurrences[entity, term] / term_doc_counts[term] / prior
        ) > -0.9 * math.log(prior)

    expected = [
        {term for term in context if discloses(entity, term)}
        for entity, context in mentions
    ]
    results = sorted(sanitise(documents(spark, enumerate(texts))).collect())
    redacted_terms = [
        {
            text[span.start : span.end].lower()
            for span in row.spans
            if span.kind == "term"
        }
        for text, row in zip(texts, results)
    ]
    assert all(expected) and redacted_terms == [set()] * 150 + expected


def _sanitise_texts(spark, texts):
    return [
        row.text
        for row in sorted(sanitise(documents(spark, enumerate(texts))).collect())
    ]


def test_redacts_disclosing_terms_at_any_distance(spark):
    filler = "and so on " * 30
    texts = [f"Zyxwell {filler}zw@mail.test"]
    texts += [f"Quibble q@mail.test {filler}"] * 16 + [
        f"Quibble {filler}q@mail.test"
    ] * 4
    texts += [f"Wombly w@mail.test {filler}"] * 9 + [f"w@mail.test {filler}Wombly"]
    texts += [f"jorvik@mail.test {filler}"] * 3 + [f"Jorvik {filler}jorvik@mail.test"]
    expected = [
        re.sub(r"[A-Z]\w+", "[removed]", re.sub(r"\S+@\S+", "[email]", t))
        for t in texts
    ]
    background_texts = [filler] * 24 + [f"Quibble {filler}"]
    assert (
        _sanitise_texts(spark, texts + background_texts) == expected + background_texts
    )


def test_redacts_every_name_in_large_contact_list(spark):
    names = [f"n{n:x}" for n in range(20_000)]
    contact_list = " ".join(names + [f"user{n}@mail.test" for n in range(20_000)])
    words = _sanitise_texts(spark, [contact_list, "other", "texts"])[0].split()
    assert Counter(words) == {"[removed]": 20_000, "[email]": 20_000}


def test_sanitise_handles_edge_case_rows(spark):
    long_runs = "7" * 300_000 + " @ " + "a" * 300_000 + " +1" + " " * 100_000
    long_runs += "b@c" + ".d" * 100_000
    mailing_list = "é ".join(f"user{n}@mail.test" for n in range(20_000))
    rows = [
        *EDGE_CASE_ROWS,
        (30, long_runs),
        (31, mailing_list),
        (32, "x1.2.3.4@mail.test!"),
    ]
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected += [
        (30, long_runs[:-200_003] + "[email]"),
        (31, "é ".join(["[email]"] * 20_000)),
    ]
    expected += [(32, "[email][ip]!")]
    result_df = sanitise(documents(spark, rows), DisclosurePolicy(min_texts=2))
    assert collect_row_counts(result_df.drop("spans")) == Counter(expected)
    (mailing_list_row,) = (
        sanitise(documents(spark, rows)).filter("doc_id = 31").collect()
    )
    assert mailing_list_row.text == "[removed] ".join(["[email]"] * 20_000)
