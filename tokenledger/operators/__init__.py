"""Table operators: ``DataFrame -> DataFrame`` transformations over request logs."""
