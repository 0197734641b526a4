"""DataFrame operators that Spark lacks, designed to avoid straggler tasks caused by key skew."""
