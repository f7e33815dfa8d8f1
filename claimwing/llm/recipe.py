"""Training data preparation settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwing.llm.mixing.domains import DomainClassifier
from claimwing.llm.packing.pieces import TokenizerSpec

logger = logging.getLogger(__name__)

N_SHARDS = 16

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

LOW_QUALITY = "low_quality"

# Target token share per domain: high-quality prose by language, plus a little low-quality text in any language.
DOMAIN_WEIGHTS = {"en": 0.47, "de": 0.18, "fr": 0.18, "es": 0.13, LOW_QUALITY: 0.04}

# Spark redacts a config value in its logs if the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.claimwing.pseudonyms.secret"
_TRIAL_KEY = "a public key, for trial runs only"


def load_vocabulary() -> TokenizerSpec:
    """Return the spec for the tokenizer file in TOKENIZER_DIR."""
    return TokenizerSpec.named(TOKENIZER_FILE, EOS_TOKEN_ID)


def fit_domain_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit a classifier for the domains in `DOMAIN_WEIGHTS` on documents that have a `quality` label."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labelled_docs = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    return DomainClassifier.fit(
        docs, labelled_docs.select("doc_id", domain.alias("domain"))
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Read the key from the Spark config. If unset, warn and use a public default that lets anyone recover the PII."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_SETTING, None)):
        logger.warning(
            "%s is not set, so the pseudonyms use a public key and protect nothing.",
            PSEUDONYM_KEY_SETTING,
        )
    return (key or _TRIAL_KEY).encode()
