"""Licence notice detection using only built-in DataFrame functions.

A multinomial logistic regression on sparse word n-grams classifies each paragraph as a licence family or
*unknown*. The logit margin over the unknown class is calibrated on held-out examples. A prediction is
*confirmed* if the paragraph also contains most of the n-grams in one of the family's templates.
The model is embedded in the query plan as literals, so scanning requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.llm import license_notices as notices
from tidymill.llm.corpus import bounded_sample, typed_literal, doc_id, text_or_empty
from tidymill.plans.scratch import materialize

UNKNOWN = "unknown"

# A blank line, or a line break after the end of a sentence. Other line breaks are treated as line wrapping.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:[ \t\r]*\n|(?<=[.!?][ \r]?\n))"
# Numbers, single letters and stop words. N-grams made up only of these carry no licence signal.
_STOP_WORD_PATTERN = r"(\d+|\w|an|and|any|are|as|at|be|by|for|in|is|it|its|nd|no|of|on|one|or|that|the|this|to|was|with)"


@dataclass(frozen=True)
class LicenseModel:
    """Trained classifier: class labels (``UNKNOWN`` first), with n-gram weights and template n-grams per class."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    margin_scale: float
    margin_offset: float
    templates: Sequence[Sequence[Sequence[str]]]


def train(
    docs: DataFrame, max_documents: int = 500, max_paragraphs: int = 2_000
) -> LicenseModel:
    """Train the classifier on reference licence text, with additional negatives sampled from the corpus.

    Up to ``max_paragraphs`` paragraphs from up to ``max_documents`` documents are labelled unknown, excluding any
    that resemble a template. The corpus may be empty. A fifth of the examples are held out for calibration.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *sorted({*notices.LICENSE_NAMES, *notices.LICENSE_CLAUSES})]
    template_texts = [
        [*notices.LICENSE_NAMES.get(name, []), *notices.LICENSE_CLAUSES.get(name, [])]
        for name in classes
    ]
    template_ngrams = F.transform(
        typed_literal(template_texts, "array<array<string>>"), _ngrams_per_text
    )
    templates = spark.range(1).select(template_ngrams).first()[0]

    synthetic_examples = _build_synthetic_examples(spark, classes)
    ngrams = synthetic_examples.select(F.explode("ngrams").alias("ngram")).distinct()
    vocabulary = sorted(
        row.ngram
        for row in ngrams.filter(
            ~F.col("ngram").rlike(f"^{_STOP_WORD_PATTERN}( {_STOP_WORD_PATTERN})*$")
        ).collect()
    )

    sample = bounded_sample(
        docs.select(doc_id(), text_or_empty()), "doc_id", max_documents
    )
    paragraphs = materialize(
        sample.select(F.inline(_candidate_paragraphs(F.col("text"), vocabulary)))
    )
    all_templates = typed_literal(
        [template for family in templates for template in family],
        "array<array<string>>",
    )
    negatives = bounded_sample(paragraphs, "text", max_paragraphs).filter(
        _max_template_containment("ngrams", all_templates) < 0.5
    )
    examples = synthetic_examples.union(negatives.select(F.lit(0.0), "text", "ngrams"))

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    held_out = (F.pmod(F.hash("text"), F.lit(5)) == 0).alias("held_out")
    features = materialize(
        vectorizer.transform(examples).select("label", "features", held_out).coalesce(1)
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    classifier = estimator.fit(features.filter("NOT held_out"))

    margins = classifier.transform(features.filter("held_out")).select(
        (F.col("label") > 0).cast("double").alias("label"),
        array_to_vector(
            F.array(_logit_margin(vector_to_array(F.col("rawPrediction"))))
        ).alias("features"),
    )
    calibration = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(margins)
    weights = dict(zip(vocabulary, classifier.coefficientMatrix.toArray().T.tolist()))
    scale = float(calibration.coefficients[0])
    offset = calibration.intercept
    return LicenseModel(
        classes,
        classifier.interceptVector.toArray().tolist(),
        weights,
        scale,
        offset,
        templates,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the sorted confirmed ``families`` and all ``notices`` for each row of ``docs``.

    A notice is a paragraph whose calibrated ``probability`` of a known licence is at least ``min_probability``.
    It includes the zero-based ``paragraph`` index, ``text``, ``family``, ``similarity`` to the family's closest
    template, and ``confirmed`` (similarity of at least ``min_similarity``). Ties are broken by family name.

    All paragraphs are classified regardless of text length, and null or empty texts have no notices. Ids are
    passed through, so they may be null or duplicated. Empty input returns no rows.
    """
    weights = typed_literal(model.weights, "map<string, array<double>>")
    templates = typed_literal(model.templates, "array<array<array<string>>>")

    def with_logits(paragraph: Column) -> Column:
        known_ngrams = F.filter(
            paragraph["ngrams"], lambda ngram: ngram.isin(*model.weights)
        )
        logits = F.aggregate(
            known_ngrams,
            typed_literal(model.intercepts, "array<double>"),
            lambda acc, ngram: F.zip_with(
                acc, weights[ngram], lambda total, weight: total + weight
            ),
        )
        return F.struct(paragraph.alias("paragraph"), logits.alias("logits"))

    def predict_probability(scored: Column) -> Column:
        return 1 / (
            1
            + F.exp(
                -model.margin_scale * _logit_margin(scored["logits"])
                - model.margin_offset
            )
        )

    def build_notice(scored: Column) -> Column:
        family_logits = _family_logits(scored["logits"])
        class_index = F.array_position(family_logits, F.array_max(family_logits)).cast(
            "int"
        )
        similarity = _max_template_containment(
            scored["paragraph"]["ngrams"], F.get(templates, class_index)
        )
        return F.struct(
            scored["paragraph"]["number"].alias("paragraph"),
            scored["paragraph"]["text"].alias("text"),
            F.get(F.lit(list(model.classes)), class_index).alias("family"),
            predict_probability(scored).alias("probability"),
            similarity.alias("similarity"),
            (similarity >= min_similarity).alias("confirmed"),
        )

    classified = F.transform(
        _candidate_paragraphs(text_or_empty(), model.weights), with_logits
    )
    detections = F.transform(
        F.filter(
            classified, lambda scored: predict_probability(scored) >= min_probability
        ),
        build_notice,
    )
    families = F.array_sort(
        F.array_distinct(
            F.filter("notices", lambda notice: notice["confirmed"])["family"]
        )
    )
    return docs.select(doc_id(), detections.alias("notices")).select(
        "doc_id", families.alias("families"), "notices"
    )


def _build_synthetic_examples(spark: SparkSession, classes: Sequence[str]) -> DataFrame:
    """Render every name and clause in each of its templates, returning ``label``, ``text`` and ``ngrams``."""
    example_specs = [
        (
            {**notices.LICENSE_NAMES, UNKNOWN: notices.UNKNOWN_LICENSE_NAMES},
            notices.NAME_TEMPLATES,
        ),
        (
            {**notices.LICENSE_CLAUSES, UNKNOWN: notices.HARD_NEGATIVES},
            notices.CLAUSE_TEMPLATES,
        ),
    ]
    rows = [
        {"label": classes.index(family), "text": template.format(phrase)}
        for phrases, templates in example_specs
        for family in phrases
        for phrase in phrases[family]
        for template in templates
    ]
    texts = (
        spark.range(1)
        .coalesce(1)
        .select(
            F.inline(typed_literal(rows, "array<struct<label: double, text: string>>"))
        )
    )
    return texts.withColumn("ngrams", _ngrams_per_text(F.array("text"))[0])


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams."""
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.array_union(words, F.array_compact(bigrams))


def _ngrams_per_text(texts: Column) -> Column:
    return F.transform(F.transform(texts, _tokenize), _ngrams)


def _candidate_paragraphs(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return ``number``, ``text`` and ``ngrams`` for paragraphs with a vocabulary word. The rest count as unknown."""
    # Checking unigrams is sufficient: every vocabulary bigram contains a vocabulary unigram.
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]
    paragraphs = F.transform(
        F.split(text, _PARAGRAPH_BREAK_PATTERN),
        lambda paragraph, i: F.struct(
            i.alias("number"),
            paragraph.alias("text"),
            _tokenize(paragraph).alias("words"),
        ),
    )
    return F.transform(
        F.filter(
            paragraphs,
            lambda paragraph: F.exists(
                paragraph["words"], lambda word: word.isin(unigrams)
            ),
        ),
        lambda paragraph: F.struct(
            paragraph["number"].alias("number"),
            paragraph["text"].alias("text"),
            _ngrams(paragraph["words"]).alias("ngrams"),
        ),
    )


def _family_logits(logits: Column) -> Column:
    return F.slice(logits, 2, F.size(logits))


def _logit_margin(logits: Column) -> Column:
    """Return the highest family logit minus the unknown class logit."""
    return F.array_max(_family_logits(logits)) - logits[0]


def _max_template_containment(ngrams: Column | str, templates: Column) -> Column:
    """Return the largest fraction of any template's n-grams contained in ``ngrams``."""
    scores = F.transform(
        templates,
        lambda template: F.size(F.array_intersect(ngrams, template)) / F.size(template),
    )
    return F.array_max(scores)
