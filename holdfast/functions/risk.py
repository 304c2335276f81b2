"""Convert risk scores to binary predictions, labels and risk bands."""

from pyspark.sql import Column

from holdfast.functions.values import first_match, recode

# The flag threshold is exclusive; band lower bounds are inclusive.
FLAG_THRESHOLD = 0.5
BAND_LOWER_BOUNDS = {"High": 0.5, "Moderate": 0.3}
LOWEST_BAND = "Low"
LABELS = {1: "Likely to Leave", 0: "Likely to Stay"}


def predicted(risk: Column) -> Column:
    """Return 1 if the score exceeds the threshold, 0 if it does not and null for a null score."""
    return (risk > FLAG_THRESHOLD).cast("int")


def risk_label(risk: Column) -> Column:
    """Return the display label of the predicted class."""
    return recode(predicted(risk), LABELS)


def risk_band(risk: Column) -> Column:
    """Bin a risk score as High, Moderate or Low."""
    return first_match(
        (
            (risk >= lower_bound, band)
            for band, lower_bound in BAND_LOWER_BOUNDS.items()
        ),
        LOWEST_BAND,
    )
