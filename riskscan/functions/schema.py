"""Column names of the labelled transaction table.

A transaction row carries a key, a merchant, 30 numeric features, the
label and a landing timestamp. The detectors read only the features and
the label; keys and timestamps are never features.
"""

from __future__ import annotations

# The 30 features, in the order every vector, centre and weight list uses.
FEATURES: list[str] = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]

LABEL = "Class"
KEY = "txn_id"

# Columns of the raw feed that are neither features nor the label.
NON_FEATURES: tuple[str, ...] = ("txn_id", "merchant_id", "ingested_at")

# Columns whose summary statistics the profiling job reports.
NUMERIC_PROFILE_COLUMNS: list[str] = ["txn_id", "merchant_id"] + FEATURES + [LABEL]

# DDL of the raw feed, used by streaming readers, which need a schema.
CARD_TXNS_DDL = (
    "txn_id BIGINT, merchant_id BIGINT, "
    + ", ".join(f"{c} DOUBLE" for c in FEATURES)
    + ", Class INT, ingested_at TIMESTAMP"
)

# DDL of the stored detector scores.
DETECTOR_SCORES_DDL = (
    "score_id BIGINT, model STRING, Class INT, margin DOUBLE, prediction DOUBLE"
)

# DDL of the raw CSV export lines.
CSV_LINES_DDL = "file_name STRING, line_no BIGINT, line STRING"
