"""Table sinks: the store, the analytics dataset and a relational database."""
