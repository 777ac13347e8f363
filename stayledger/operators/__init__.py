"""DataFrame operators that Spark lacks. All are domain-agnostic and tolerate key skew."""
