"""Column expressions: ``Column -> Column`` helpers that stay inside whole-stage codegen."""
