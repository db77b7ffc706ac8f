"""Redact personal identifiers and the terms that would allow re-identification.

Redacting an email address helps little if its owner's rare name remains next to it. Following
C-sanitisation (Sánchez and Batet, 2016), each identifier is a protected entity c with
information content IC(c) = -log P(c), of which a term t discloses PMI(c; t) = log(P(c | t) / P(c)).
Probabilities are relative document frequencies. A document's terms are its words outside
identifiers, and each term co-occurs with every entity in the document, regardless of distance.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.cleaning import spans
from topicmill.llm.cleaning.identifiers import PII_RULES, find_pii_spans
from topicmill.llm.support.rows import sanitized_text
from topicmill.operators.joins import join_lookup, filter_by_batch_keys
from topicmill.sources.scratch import materialize

REDACTION_PLACEHOLDER = "[removed]"
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that control when a term is redacted.

    A term must disclose more than ``max_share`` of an entity's information content and co-occur
    with it in at least ``min_texts`` distinct texts. Most identifiers occur only once, so the
    default is 1, at the cost of also redacting unrelated rare words in their documents. A term is
    generalised to its first ``stem_length`` characters if that prefix is within the disclosure
    threshold, and is removed otherwise.
    """

    max_share: float = 0.9
    min_texts: int = 1
    stem_length: int = 3


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact PII, returning doc_id, the sanitised ``text`` and the redacted ``spans`` for each row.

    Each span has a kind (email, ip, card, phone or term), start, end and replacement. Spans are
    sorted by start and then by kind, with offsets in code points of the original text. A term that
    discloses an entity is redacted in every document containing that entity, so documents without
    identifiers are unchanged.

    Null text becomes an empty string. Identical texts get identical results, even with null or
    duplicate ids, and every row counts towards the statistics. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    texts = texts.selectExpr("*", "xxhash64(text) AS text_hash")
    terms_to_redact = (
        _find_disclosing_terms(
            _extract_entities_and_terms(texts), texts.count(), policy
        )
        .groupBy("text_hash", "term")
        .agg(F.bool_and("may_generalise").alias("may_generalise"))
        .groupBy("text_hash")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "may_generalise"))).alias(
                "hidden"
            )
        )
    )
    return _redact_texts(
        join_lookup(texts, terms_to_redact, ["text_hash"], "left"), policy.stem_length
    )


def _extract_entities_and_terms(texts: DataFrame) -> DataFrame:
    """Return each row's text_hash with its distinct ``entities`` and ``terms``."""
    entities = "transform(known, span -> concat(span.kind, ':', lower(span.value)))"
    non_pii_text = f"array_join({spans.split_around_spans('text', 'known')}, ' ')"
    terms = f"regexp_extract_all(lower({non_pii_text}), r'{_WORD_CHAR_PATTERN}++', 0)"
    struct_sql = f"named_struct('entities', array_distinct({entities}), 'terms', array_distinct({terms}))"
    struct_sql = spans.let("known", find_pii_spans("text"), struct_sql)
    return texts.selectExpr("text_hash", f"inline(array({struct_sql}))")


def _group_entity_mentions(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return one row per text and ``entity_set``, with its document frequency (``with_entity``).

    Entities that occur in exactly the same texts are disclosed by the same terms. They are
    evaluated as one set, so a long list of addresses costs no more than a single address.
    """
    mentions = pii_texts.select(
        "text_hash", "copies", F.explode("entities").alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.bit_xor("text_hash").alias("entity_set"),
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("texts"),
    )
    entity_stats = entity_stats.filter(F.col("texts") >= min_texts)
    entity_sets = entity_stats.groupBy("entity_set", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    return join_lookup(mentions, entity_sets, ["entity"]).select(
        "text_hash", "entity_set", "with_entity"
    )


def _find_disclosing_terms(
    extracted_df: DataFrame, doc_count: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return each text's terms above the disclosure threshold, with a ``may_generalise`` flag."""

    def exceeds_threshold(joint_count_col: str, term_count_col: str) -> Column:
        information_content = F.log(doc_count / F.col("with_entity"))
        conditional_prob = F.least(
            F.col(joint_count_col) / F.col(term_count_col), F.lit(1)
        )
        return (
            information_content + F.log(conditional_prob)
            > policy.max_share * information_content
        )

    term = F.explode("terms").alias("term")
    term_counts = (
        extracted_df.select(term).groupBy("term").agg(F.count("*").alias("with_term"))
    )
    term_counts = materialize(term_counts)
    stem = F.left("term", F.lit(policy.stem_length)).alias("stem")
    # A stem's most frequent term gives a lower bound on its frequency, which errs towards removal.
    stem_counts = term_counts.groupBy(stem).agg(F.max("with_term").alias("with_stem"))

    pii_texts = extracted_df.filter("size(entities) > 0").groupBy("text_hash")
    array_aggs = [F.first(name).alias(name) for name in ("entities", "terms")]
    pii_texts = materialize(pii_texts.agg(F.count("*").alias("copies"), *array_aggs))
    text_terms = pii_texts.select("text_hash", "copies", term)
    text_terms = join_lookup(
        text_terms, filter_by_batch_keys(term_counts, text_terms, ["term"]), ["term"]
    )
    candidates = join_lookup(
        text_terms, _group_entity_mentions(pii_texts, policy.min_texts), ["text_hash"]
    )
    # Prune early: most terms are too common to exceed the threshold even at maximum co-occurrence.
    candidates = materialize(
        candidates.filter(exceeds_threshold("with_entity", "with_term"))
    )

    pairs = candidates.groupBy("entity_set", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("together"), F.count("*").alias("texts")
    )
    pairs = pairs.filter(F.col("texts") >= policy.min_texts)
    pairs = pairs.filter(exceeds_threshold("together", "with_term"))
    pairs = join_lookup(materialize(pairs.select("*", stem)), stem_counts, ["stem"])
    may_generalise = ~exceeds_threshold("with_entity", "with_stem") & (
        F.col("stem") != F.col("term")
    )
    pairs = pairs.select("entity_set", "term", may_generalise.alias("may_generalise"))
    return join_lookup(candidates, pairs, ["entity_set", "term"])


def _lookup_may_generalise(word: str) -> str:
    """Build SQL that looks up a word's ``may_generalise`` flag in ``hidden``, or null if absent.

    Uses binary search on the sorted array, as Spark's linear map lookup is too slow for long texts.
    """
    probe_index = "low + shiftleft(1, power)"
    index = (
        "aggregate(sequence(int(log2(size(hidden))), 0), 0, "
        f"(low, power) -> if(get(hidden, {probe_index}).term <= word, {probe_index}, low))"
    )
    may_generalise = "if(entry.term = word, entry.may_generalise, NULL)"
    return spans.let(
        "word", word, spans.let("entry", f"hidden[{index}]", may_generalise)
    )


def _redact_texts(texts: DataFrame, stem_length: int) -> DataFrame:
    """Redact identifiers and the terms listed in each row's ``hidden`` array."""
    word_spans = spans.find_match_spans(
        "rest", f"r'{_WORD_CHAR_PATTERN}++'", "term", len(PII_RULES)
    )
    word_spans = spans.let("rest", spans.mask_spans("text", "known"), word_spans)
    may_generalise = _lookup_may_generalise("lower(span.value)")
    term_spans = f"filter({word_spans}, span -> {may_generalise} IS NOT NULL)"
    replacement = (
        "CASE WHEN span.kind != 'term' THEN concat('[', span.kind, ']') "
        f"WHEN {may_generalise} THEN concat(substr(span.value, 1, {stem_length}), '*') "
        f"ELSE '{REDACTION_PLACEHOLDER}' END"
    )
    span = (
        "named_struct('kind', span.kind, 'start', span.start, 'end', span.end, "
        f"'replacement', {replacement})"
    )
    all_spans = f"if(hidden IS NULL, known, sort_array(concat(known, {term_spans})))"
    all_spans = spans.let("known", find_pii_spans("text"), all_spans)
    texts = texts.selectExpr(
        "doc_id", "text", f"transform({all_spans}, span -> {span}) AS spans"
    )
    sanitised = spans.replace_spans("text", "spans", "spans.replacement")
    return texts.selectExpr("doc_id", f"{sanitised} AS text", "spans")
