"""The datasets built from the operators, with SQL restatements used by the tests."""
