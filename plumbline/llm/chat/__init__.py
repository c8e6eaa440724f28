"""Format conversations as training windows using only built-in Spark expressions."""
