"""DataFrame -> DataFrame building blocks of the popularity pipeline."""
