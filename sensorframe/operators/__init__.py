"""DataFrame operators over many keyed series at once; they chain with ``DataFrame.transform``."""
