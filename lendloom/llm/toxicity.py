"""Document toxicity scoring with weak supervision.

1. Labeling functions ("voters"), either lexicons or regex patterns, vote on every document. Some
   are hand-written. If labelled examples are available, additional lexicons are learned from them,
   which extends the model to other languages.
2. A generative label model estimates the voters' accuracies and correlations over the whole
   corpus, and assigns a probabilistic label to each unlabelled document.
3. A logistic regression is trained on those labels with individual terms ("cues") as features. It
   also weights terms that no voter covers, so it can generalise beyond the votes.

Term features are binary, so abuse is not diluted in long documents. Texts are deduplicated for
training, since duplicates add no evidence.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    exp,
    explode,
    explode_outer,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    md5,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import StructType

from lendloom.llm.batches import (
    Batches,
    split_by_bytes,
    build_output_schema,
    map_batches,
)
from lendloom.llm.corpus import valid_text_bytes
from lendloom.llm.label_model import LabelModel, fit_label_model
from lendloom.llm.staging import staged, stage_with_aggregate
from lendloom.llm.toxicity_voters import LEXICONS, PATTERNS, terms
from lendloom.operators.frames import small_frame
from lendloom.operators.ranking import with_rank

_RULE_BASED_VOTERS = (*PATTERNS, *LEXICONS)
_NUM_LEARNED_LEXICONS = 6
# L2 penalty, expressed as the precision of a Gaussian prior on each weight.
_REGULARIZATION_STRENGTH = 0.05
_TERM_BUFFER_SIZE = 1 << 19
_TRAINING_ROWS_PER_TASK = 20_000
# Added to every row so that the row survives the inner join with the cues and can be counted.
_SENTINEL_TERM = ""


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voter names and the label model used to train it.

    ``cues`` is the vocabulary table: each ``term`` with its index ``cue``, its ``weight`` and a
    ``votes`` bitmask with one bit per voter. A pattern's term is its name in angle brackets. The
    table remains available until the Spark application ends.
    """

    cues: DataFrame
    intercept: float
    voters: list[str]
    label_model: LabelModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents in the same way as ``score_toxicity``."""
        return self.score_cues(_find_cues(documents, self.cues))

    def score_cues(self, document_cues: DataFrame) -> DataFrame:
        """Score documents from their ``cues`` indices, returning ``repeats`` rows for each."""
        # Sum in a deterministic order so that identical texts get exactly the same score.
        weights = sort_array(collect_list("weight")).alias("weights")
        log_odds = aggregate("weights", lit(self.intercept), lambda acc, x: acc + x)
        scored = (
            _aggregate_cues(
                document_cues, self.cues, ["doc_id", "digest", "repeats"], weights
            )
            .withColumn("repeats", explode(sequence(lit(1), "repeats")))
            .select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"))
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def score_toxicity(
    documents: DataFrame, labels: DataFrame | None = None
) -> tuple[DataFrame, ToxicityModel]:
    """Train on the corpus, and return ``doc_id, score, predicted`` for each row and the model.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) for any subset of the documents. All labelled
    documents supply candidate terms and anchor the label model, and every qualifying term is kept.
    The voters and the classifier cover all documents. A score depends only on the text.

    Null and empty texts have no cues and get the base score; long texts are not truncated.
    Identical texts with the same label count as one training example, but duplicate rows are each
    scored. Labels that are null, have no id or conflict are ignored. Without labels, only the
    rule-based voters are used. Empty input gives empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    valid_labels = _get_consistent_labels(documents, labels)
    candidates = _find_candidate_terms(
        documents.select("doc_id", "text").join(valid_labels, "doc_id")
    )
    cues, n_cues = stage_with_aggregate(_build_cue_vocabulary(candidates), count("*"))
    document_cues = staged(_find_cues(documents, cues))
    examples = (
        document_cues.join(valid_labels, "doc_id", "left")
        .select("digest", "cues", "toxic")
        .distinct()
    )
    profiles, n_profiles = stage_with_aggregate(
        examples.groupBy("cues", "toxic").agg(
            F.min("digest").alias("digest"), count("*").alias("count")
        ),
        count("*"),
    )

    cues, learned_voters = _learn_lexicons(profiles, cues)
    voters = [*_RULE_BASED_VOTERS, *learned_voters]
    label_model, labelled = _label(profiles, cues, len(voters))
    weights, intercept = _fit_classifier(labelled, n_profiles, n_cues)
    weights_df = spark.createDataFrame(
        pa.table({"cue": np.arange(n_cues), "weight": weights})
    )
    weighted_cues = staged(
        cues.join(weights_df, "cue").select("term", "cue", "weight", "votes")
    )
    model = ToxicityModel(weighted_cues, intercept, voters, label_model)
    return model.score_cues(document_cues), model


def _get_consistent_labels(documents: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Return one ``doc_id, toxic`` row for each document whose labels agree."""
    if labels is None:
        labels = documents.select("doc_id", lit(0).alias("toxic")).limit(0)
    toxic = col("toxic").cast("int")
    return staged(
        labels.filter(col("doc_id").isNotNull() & toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(toxic).alias("lowest"), F.max(toxic).alias("highest"))
        .filter("lowest = highest")
        .selectExpr("doc_id", "lowest AS toxic")
    )


def _find_candidate_terms(labelled: DataFrame) -> DataFrame:
    """Return each ``term`` associated with toxic examples and its confidence (``sureness``)."""
    examples = labelled.select("toxic", valid_text_bytes().alias("body")).distinct()
    counts = map_batches(examples, _count_terms, "term string, toxic int, n bigint")
    n_toxic = F.sum(col("toxic") * col("n"))
    total = F.sum("n")
    # Lower bound of the Wilson score interval for the toxic fraction, with z = 2.
    confidence = (n_toxic + 2 - 2 * sqrt(n_toxic * (total - n_toxic) / total + 1)) / (
        total + 4
    )
    return staged(
        counts.groupBy("term")
        .agg(confidence.alias("sureness"))
        .filter("sureness > 0.3")
    )


def _count_terms(batches: Batches) -> Iterator[list]:
    counts_by_label = {0: Counter(), 1: Counter()}

    def flush() -> Iterator[list]:
        for toxic, term_counts in counts_by_label.items():
            yield [
                list(term_counts),
                np.full(len(term_counts), toxic),
                list(term_counts.values()),
            ]
            term_counts.clear()

    for batch in split_by_bytes(batches, "body", 1 << 20):
        for toxic, body in zip(batch["toxic"].to_pylist(), batch["body"].to_pylist()):
            counts_by_label[toxic].update(terms(body.decode()))
        if sum(map(len, counts_by_label.values())) > _TERM_BUFFER_SIZE:
            yield from flush()
    yield from flush()


def _build_cue_vocabulary(candidates: DataFrame) -> DataFrame:
    """Index candidate and rule terms from 0 by descending confidence, with rule-based ``votes``."""
    term_lists = [[f"<{name}>"] for name in PATTERNS] + [
        words.split() for words in LEXICONS.values()
    ]
    rows = [
        (term, 1 << i)
        for i, voter_terms in enumerate(term_lists)
        for term in voter_terms
    ]
    rule_terms = small_frame(candidates.sparkSession, rows, "term string, votes int")
    cues = (
        candidates.unionByName(rule_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(F.max("sureness").alias("sureness"), _combine_votes())
    )
    ranked = with_rank(cues, [desc("sureness"), "term"], name="cue")
    return ranked.withColumn("cue", expr("int(cue - 1)"))


def _find_cues(documents: DataFrame, cues: DataFrame) -> DataFrame:
    """Return the matched ``cues`` and row count (``repeats``) per ``doc_id`` and ``digest``."""
    body = valid_text_bytes()
    hashed = documents.select(
        "doc_id", unhex(md5(body)).alias("digest"), body.alias("body")
    )
    keys = ["doc_id", "digest"]
    tokenized = map_batches(
        hashed, _extract_terms, build_output_schema(hashed, keys, "terms array<string>")
    )
    sentinel = small_frame(
        documents.sparkSession, [(_SENTINEL_TERM, None)], "term string, cue int"
    )
    return (
        tokenized.select(*keys, explode("terms").alias("term"))
        .join(cues.select("term", "cue").union(sentinel), "term")
        .groupBy(*keys)
        .agg(
            sort_array(collect_set("cue")).alias("cues"),
            count_if(isnull("cue")).alias("repeats"),
        )
    )


def _extract_terms(batches: Batches) -> Iterator[list]:
    for batch in split_by_bytes(batches, "body", 1 << 20):
        texts = batch["body"].cast(pa.string())
        term_lists = [[_SENTINEL_TERM, *terms(text)] for text in texts.to_pylist()]
        for name, pattern in PATTERNS.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                term_lists[row].append(f"<{name}>")
        yield [batch["doc_id"], batch["digest"], term_lists]


def _aggregate_cues(
    df: DataFrame, cues: DataFrame, keys: list[str], agg_expr: Column
) -> DataFrame:
    """Join each row's cues to the vocabulary and aggregate by ``keys``, which identify the row."""
    exploded = df.select(*keys, explode_outer("cues").alias("cue"))
    return exploded.join(cues, "cue", "left").groupBy(*keys).agg(agg_expr)


def _combine_votes() -> Column:
    return coalesce(bit_or("votes"), lit(0)).alias("votes")


def _learn_lexicons(
    profiles: DataFrame, cues: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Learn lexicons, and return the cues with their votes added and the lexicon names.

    A term is included if it is the highest-confidence cue in at least two toxic examples. This
    excludes terms that merely co-occur with abuse.
    """
    examples = profiles.filter("toxic = 1").select(
        array_min("cues").alias("cue"), "count"
    )
    top_cues = examples.groupBy("cue").agg(F.sum("count").alias("n")).filter("n >= 2")
    selected = top_cues.join(cues.filter("sureness IS NOT NULL"), "cue", "left_semi")
    vote_bit = f"shiftleft(1, {len(_RULE_BASED_VOTERS)} + int((rank - 1) % {_NUM_LEARNED_LEXICONS}))"
    assigned, n_selected = stage_with_aggregate(
        with_rank(selected, ["cue"]).selectExpr("cue", f"{vote_bit} AS drawn"),
        count("*"),
    )
    merged = cues.join(assigned, "cue", "left").withColumn(
        "votes", expr("votes | nvl(drawn, 0)")
    )
    names = [f"drawn_{i + 1}" for i in range(min(_NUM_LEARNED_LEXICONS, n_selected))]
    return staged(merged.drop("drawn")), names


def _label(
    profiles: DataFrame, cues: DataFrame, n_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and add its ``posterior``. Collects at most 2 ** n_voters patterns."""
    voted = staged(
        profiles.join(
            _aggregate_cues(profiles, cues, ["digest"], _combine_votes()), "digest"
        )
    )
    vote_counts = voted.groupBy("votes", "toxic").agg(F.sum("count")).collect()
    table = np.unique(np.array(vote_counts, float).reshape(-1, 3), axis=0)
    patterns = table[:, 0].astype(int)
    votes = patterns[:, None] >> np.arange(n_voters) & 1
    model = fit_label_model(votes, counts=table[:, 2], known=table[:, 1])
    posteriors = dict(zip(patterns.tolist(), model.posterior(votes).tolist()))
    lookup = small_frame(
        profiles.sparkSession, posteriors.items(), "votes int, posterior double"
    )
    return model, voted.join(broadcast(lookup), "votes")


def _fit_classifier(
    labelled: DataFrame, n_rows: int, n_cues: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and intercept.

    Each row is expanded into one weighted example per class.
    """
    toxic = col("count") * coalesce("toxic", "posterior")
    n_documents, toxic_rate = labelled.agg(
        F.sum("count"), F.sum(toxic) / F.sum("count")
    ).first()
    if n_rows < 2 or toxic_rate in (0, 1):
        toxic_rate = min(max(toxic_rate or 0, 1e-9), 1 - 1e-9)
        return np.zeros(n_cues), math.log(toxic_rate / (1 - toxic_rate))

    def make_example(label: float, weight: Column) -> Column:
        return struct(lit(label).alias("label"), weight.alias("weight"))

    examples = labelled.repartition(math.ceil(n_rows / _TRAINING_ROWS_PER_TASK)).select(
        _cue_vector(n_cues).alias("features"),
        inline(
            array(make_example(1.0, toxic), make_example(0.0, col("count") - toxic))
        ),
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION_STRENGTH / n_documents,
        standardization=False,
        maxIter=60,
    )
    model = estimator.fit(examples)
    return model.coefficients.toArray(), model.intercept


def _cue_vector(n_cues: int) -> Column:
    """Convert ``cues`` to a binary sparse vector via JSON, so Spark needs no vocabulary."""
    ones = "array_repeat(1D, size(cues))"
    sparse = (
        f"named_struct('type', 0, 'size', {n_cues}, 'indices', cues, 'values', {ones})"
    )
    vector_json = to_json(struct(expr(sparse).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
