"""BM25 retrieval of legal passages to ground each lead's prompt in local law.

A lead's search query is the set of instruments that the rules recommend. There are only a few distinct sets regardless
of the number of leads, so the corpus is ranked once per jurisdiction and set rather than once per lead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.inference.prompts import build_profile_prompt
from leadloom.intake.rules import DEFAULT_RULES, TriageRules, triage
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import named
from leadloom.operators.sizes import ensure_size_estimate
from leadloom.workspace import materialize_with_metrics
from leadloom.schemas import get_extra_columns

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
LAW_HEADING = "Relevant law:"


def with_legal_context(
    leads: DataFrame,
    passages: DataFrame,
    top_k: int = 3,
    rules: TriageRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each raw lead's ``prompt`` with its jurisdiction's ``top_k`` passages appended, and their ``passage_ids``.

    ``leads`` must have a ``jurisdiction``. ``passages`` must have a unique ``passage_id``, a ``jurisdiction`` and a
    ``text``. Leads with no matching passage get the base prompt.
    """
    query_keys = ["jurisdiction", "need"]
    extra_columns = get_extra_columns(leads.columns)
    leads = leads.withColumn("_raw", F.struct(*map(named, extra_columns)))
    lead_queries = triage(leads, rules).withColumn(
        "need", F.array_join("recommended_instruments", " ")
    )
    vocabulary = _words(F.lit(" ".join(rules.instrument_conditions)))
    scores = bm25_scores(
        lead_queries.select(*query_keys).distinct(), passages, vocabulary
    )

    rank_window = Window.partitionBy(*query_keys).orderBy(F.desc("score"), "passage_id")
    top_scores = ensure_size_estimate(
        scores.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= top_k
        )
    )
    top_passages = lookup_join(
        passages.select("passage_id", "text"), top_scores, ["passage_id"], "inner"
    )
    ranked_passages = F.sort_array(
        F.collect_list(F.struct("rank", "passage_id", "text"))
    )
    passages_by_query = top_passages.groupBy(*query_keys).agg(
        ranked_passages.alias("law")
    )

    legal_context = F.concat(F.lit(f"{LAW_HEADING}\n"), F.array_join("law.text", "\n"))
    return lookup_join(
        lead_queries, ensure_size_estimate(passages_by_query), query_keys
    ).select(
        "item_id",
        "row_number",
        "jurisdiction",
        F.coalesce("law.passage_id", F.array()).alias("passage_ids"),
        F.concat_ws(
            "\n\n",
            build_profile_prompt(
                [F.col("_raw")[name].alias(name) for name in extra_columns]
            ),
            legal_context,
        ).alias("prompt"),
    )


def bm25_scores(
    queries: DataFrame, passages: DataFrame, vocabulary: Column
) -> DataFrame:
    """Compute the BM25 ``score`` for each passage and query (``need``) that share a jurisdiction and a term.

    ``vocabulary`` is a constant array of all possible query terms; only those are indexed.
    """
    tokenized = passages.select(
        "passage_id",
        "jurisdiction",
        _words(F.coalesce("text", F.lit(""))).alias("words"),
    )
    indexed_terms = F.filter("words", lambda word: F.array_contains(vocabulary, word))
    index, corpus_stats = materialize_with_metrics(
        tokenized.withColumns({"length": F.size("words"), "words": indexed_terms}),
        size=F.count("*"),
        words=F.sum("length"),
    )
    term = F.col("term")
    postings = index.withColumn("term", F.explode(F.array_distinct("words")))
    doc_freq = F.count("*")
    idf = postings.groupBy("term").agg(
        F.log1p((corpus_stats["size"] - doc_freq + 0.5) / (doc_freq + 0.5)).alias(
            "rarity"
        )
    )
    query_terms = queries.withColumn(
        "term", F.explode(F.array_distinct(_words(F.col("need"))))
    )

    term_freq = F.size("words") - F.size(F.array_remove("words", term))
    relative_length = (
        F.col("length") / (corpus_stats["words"] or 1) * corpus_stats["size"]
    )
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_score = F.col("rarity") * term_freq * (BM25_K1 + 1) / (term_freq + length_norm)
    return (
        lookup_join(
            postings,
            ensure_size_estimate(query_terms.join(idf, "term")),
            ["jurisdiction", "term"],
            "inner",
        ).groupBy("jurisdiction", "need", "passage_id")
        # Decimal sums are order-independent, so identical passages get exactly the same score.
        .agg(F.sum(term_score.cast("decimal(18,9)")).alias("score"))
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
