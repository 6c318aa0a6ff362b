"""Fit thresholds and a match model on steward labels, persist them, and reuse them to score later lists."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators import labels, learning
from firmlink.operators.pairs import first_matching_tier_sql, scored_candidates
from firmlink.operators.staging import IS_MASTER, IS_RECORD
from firmlink.plans import catalog
from firmlink.rules import Thresholds, standard_rule
from firmlink.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def build_labelled_pairs(staged_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Compare the reviewed pairs of staged rows and return each pair with its latest label."""
    return labels.classify_pairs_by_id(labels.get_latest_labels(reviews_df), staged_df)


def learn_thresholds(warehouse: Warehouse, labelled_df: DataFrame) -> Thresholds:
    """Select the thresholds that best fit the labelled pairs and store them with their F1 score."""
    warehouse.replace(
        catalog.TUNED_THRESHOLDS,
        labels.select_best_thresholds(labels.sweep_thresholds(labelled_df)),
    )
    thresholds = load_thresholds(warehouse)
    logger.info("Stored %s in %s", thresholds, warehouse.root)
    return thresholds


def learn_model(warehouse: Warehouse, labelled_df: DataFrame) -> learning.MatchModel:
    """Train a match model on the labelled pairs and store it with its held-out F1 score."""
    examples_df = learning.training_examples(labelled_df)
    model = learning.MatchModel.train(examples_df)
    with warehouse.update("learn") as update:
        update.replace(catalog.MATCH_MODEL, model.to_table(warehouse.spark))
        metrics_df = update.replace(
            catalog.MATCH_MODEL_QUALITY, learning.held_out_report(model, examples_df)
        )
    logger.info(
        "Stored a model in %s; held-out f1: %s",
        warehouse.root,
        dict(metrics_df.select("method", "f1").collect()),
    )
    return model


def load_thresholds(warehouse: Warehouse) -> Thresholds:
    """Load the thresholds stored by `learn_thresholds`."""
    return labels.as_thresholds(warehouse.read(catalog.TUNED_THRESHOLDS))


def score_with_stored_model(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Run `score_against_master` with the stored model and thresholds. Reads no labels and writes nothing."""
    model = learning.MatchModel.from_table(warehouse.read(catalog.MATCH_MODEL))
    return score_against_master(staged_df, model, load_thresholds(warehouse))


def score_against_master(
    staged_df: DataFrame,
    model: learning.MatchModel,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Score every record-to-master candidate pair with the model, and add the rule's decision as `tuned_match`."""
    pairs_df = scored_candidates(
        staged_df.filter(IS_RECORD),
        staged_df.filter(IS_MASTER),
        shown=(["row_id"], ["row_num"]),
    )
    id_columns = {
        "record_key": F.col("record.row_id"),
        "company_id": F.col("target.row_num"),
    }
    tuned_match = F.expr(
        first_matching_tier_sql(standard_rule(thresholds), "is_nameless")
    ).isNotNull()
    scored_df = model.score(
        pairs_df.withColumns({**id_columns, "tuned_match": tuned_match})
    )
    return scored_df.select(*id_columns, "probability", "is_match", "tuned_match")
