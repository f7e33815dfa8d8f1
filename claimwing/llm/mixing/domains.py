"""Train a domain classifier on labelled documents and predict posterior probabilities for every document."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.config import SEED
from claimwing.llm.rows import row_key, text_or_empty
from claimwing.operators.sampling import random_key, sample_exactly
from claimwing.session import materialize

UNKNOWN_DOMAIN = "unknown"

# Split terms on whitespace and before each run of ASCII punctuation.
_TERM_BOUNDARY = r"\s+|(?=\p{Punct})(?<![\s\p{Punct}])"

_EXAMPLES_PER_TASK = 2000


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. At most `max_examples` labelled documents are sampled, by a hash of their ids."""

    max_examples: int = 10_000
    n_features: int = 1 << 14
    penalty: float = 1e-5
    max_iterations: int = 40
    seed: int = SEED


DEFAULT_CLASSIFIER_SETTINGS = ClassifierSettings()


@dataclass(frozen=True)
class DomainClassifier:
    """A multinomial logistic regression on the hashed term frequencies of each document's full text."""

    domains: tuple[str, ...]
    n_features: int
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ClassifierSettings = DEFAULT_CLASSIFIER_SETTINGS,
    ) -> DomainClassifier:
        """Train on the documents that have a `domain` in `labels`, joined on `doc_id`. Null labels are ignored.

        If the examples cover one domain, it is always predicted. With no examples, `UNKNOWN_DOMAIN` is predicted.
        """
        # The sample has at most `max_examples` rows, which bounds the broadcast and the collected list of domains.
        sample = docs.select("doc_id", "text").join(
            F.broadcast(_sample_labels(labels, settings)), "doc_id"
        )
        examples = _with_features(sample, settings.n_features).select(
            "domain", "features"
        )
        examples = materialize(
            examples.repartition(-(-settings.max_examples // _EXAMPLES_PER_TASK))
        )
        domains = tuple(
            sorted(row.domain for row in examples.select("domain").distinct().collect())
        )
        if len(domains) < 2:
            return cls(domains or (UNKNOWN_DOMAIN,), settings.n_features, None)
        estimator = LogisticRegression(
            family="multinomial",
            regParam=settings.penalty,
            maxIter=settings.max_iterations,
            standardization=False,
        )
        label = F.array_position(F.lit(list(domains)), F.col("domain")) - 1
        return cls(
            domains,
            settings.n_features,
            estimator.fit(examples.withColumn("label", label)),
        )

    def memberships(self, docs: DataFrame, token_count: str | None = None) -> DataFrame:
        """Return `row_key`, `n_tokens` and `posteriors` (in the order of `domains`) for each row.

        `n_tokens` is read from the `token_count` column if given, with null or negative counts treated as 0.
        Otherwise it is the number of terms in the text.
        """
        count_cols = (
            [F.greatest(F.col(token_count), F.lit(0)).alias("n_tokens")]
            if token_count
            else []
        )
        featurized = _with_features(
            docs.select(row_key().alias("row_key"), "text", *count_cols),
            self.n_features,
        )
        n_tokens = F.col("n_tokens") if token_count else F.size("terms")
        posteriors = vector_to_array("probability") if self.model else F.lit([1.0])
        scored = self.model.transform(featurized) if self.model else featurized
        return scored.select(
            "row_key",
            n_tokens.cast("long").alias("n_tokens"),
            posteriors.alias("posteriors"),
        )


def _sample_labels(labels: DataFrame, settings: ClassifierSettings) -> DataFrame:
    """Sample up to `max_examples` labels, first downsampling to about twice that to bound the final task's input."""
    valid_labels = materialize(
        labels.select("doc_id", F.col("domain").cast("string")).dropna()
    )
    downsample_factor = max(1, valid_labels.count() // (2 * settings.max_examples))
    downsampled = valid_labels.filter(
        F.pmod(
            random_key("doc_id", settings.seed, "thinning"), F.lit(downsample_factor)
        )
        == 0
    )
    return sample_exactly(downsampled, "doc_id", settings.max_examples, settings.seed)


def _with_features(docs: DataFrame, n_features: int) -> DataFrame:
    tokenized = docs.withColumn(
        "terms", F.array_remove(F.split(text_or_empty(), _TERM_BOUNDARY), "")
    )
    term_counts = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=n_features
    ).transform(tokenized)
    return Normalizer(inputCol="counts", outputCol="features").transform(term_counts)
