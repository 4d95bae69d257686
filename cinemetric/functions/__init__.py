"""Column expressions shared by the operators: keyed draws, text rendering and
parsing, genre tokens and release years. All but the Unicode normaliser are
built-in Spark expressions and stay inside whole-stage code generation."""
