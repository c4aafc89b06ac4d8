"""Predict a postcode's parish by weighted nearest-neighbor voting.

Postcodes are assigned street by street, so the neighbors are the closest labelled postcodes in sort
order. Votes are weighted by proximity and by matching registry address fields. The weights are
fixed and no postcode votes for itself, so accuracy on the labelled postcodes is a valid
leave-one-out estimate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.operators.gazetteer import aggregate_registry_by_postcode
from townwire.operators.joins import skew_join
from townwire.operators.ordering import with_prefix_sum
from townwire.session import checkpoint

# Vote weights for the first, second and third nearest labelled postcodes on either side.
POSTCODE_PREFIX_LENGTHS = (6, 3, 2)
# Vote multipliers applied when both postcodes have the same municipality code, locality code,
# locality name or street code.
MATCH_WEIGHTS = {"cc": 4, "llll": 3, "localidade": 3, "art_cod": 4}
# Added to the denominator so that a few weak votes give low confidence, even if unanimous.
CONFIDENCE_SMOOTHING = 50


def _get_unambiguous_postcodes(lookup: DataFrame) -> DataFrame:
    """Label the postcodes that map to exactly one named parish. Ambiguous ones get a null label."""
    label_expr = "if(count(*) = 1, min(struct(municipality, parish)), NULL) AS label"
    return lookup.filter("parish <> ''").groupBy("postcode").agg(F.expr(label_expr))


def suggest_parishes(registry: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each registry postcode with its known parish, suggested parish and ``confidence``."""
    address_fields = ", ".join(f"min({field}) AS {field}" for field in MATCH_WEIGHTS)
    address = F.expr(f"struct({address_fields}) AS own")
    addresses = (
        aggregate_registry_by_postcode(registry, *MATCH_WEIGHTS)
        .groupBy("postcode")
        .agg(address)
    )
    postcodes = addresses.join(_get_unambiguous_postcodes(lookup), "postcode", "left")
    is_labelled = F.expr("int(label IS NOT NULL)")
    postcodes = checkpoint(
        with_prefix_sum(postcodes, (), "postcode", is_labelled, "known_below")
    )

    neighbors = postcodes.filter("label IS NOT NULL").selectExpr(
        "known_below AS voter", "label AS vote", "own AS other"
    )
    stack_args = ", ".join(
        f"known_below - {offset + 1}, {weight},"
        f" known_below + int(label IS NOT NULL) + {offset}, {weight}"
        for offset, weight in enumerate(POSTCODE_PREFIX_LENGTHS)
    )
    candidate_pairs = postcodes.selectExpr(
        "*",
        f"stack({2 * len(POSTCODE_PREFIX_LENGTHS)}, {stack_args}) AS (voter, weight)",
    )
    factors = (
        f"if(own.{field} = other.{field}, {n}, 1)" for field, n in MATCH_WEIGHTS.items()
    )
    weight_expr = f"if(vote IS NULL, 0, weight * {' * '.join(factors)})"
    return (
        skew_join(candidate_pairs, neighbors, "voter", "left")
        .groupBy("postcode", "label", "vote")
        .agg(F.expr(f"sum({weight_expr}) AS weight"))
        .groupBy("postcode", "label")
        .agg(
            F.expr("max(struct(weight, vote)) AS best"), F.expr("sum(weight) AS total")
        )
        .selectExpr(
            "postcode",
            "label.municipality AS known_municipality",
            "label.parish AS known_parish",
            "best.vote.municipality AS suggested_municipality",
            "best.vote.parish AS suggested_parish",
            f"best.weight / (total + {CONFIDENCE_SMOOTHING}) AS confidence",
        )
    )


def suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled postcodes and the accuracy on them."""
    is_correct = "known_municipality <=> suggested_municipality AND known_parish <=> suggested_parish"
    return suggestions.filter("known_parish IS NOT NULL").selectExpr(
        "count(*) AS n_labelled", f"avg(int({is_correct})) AS accuracy"
    )
