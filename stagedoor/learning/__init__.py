"""ML models trained on the feeds to enrich profiles and events with segments, scores and recommendations."""

SEED = 7

# Task completion order causes small floating-point differences between fits. Rounding makes results reproducible.
STABLE_DECIMALS = 5

# Feature hashing keeps the model size fixed without dropping any words from the vocabulary.
NUM_HASH_FEATURES = 2**16
