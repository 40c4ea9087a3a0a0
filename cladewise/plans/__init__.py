"""Query plans over a data folder, the DuckDB SQL stating their results, and the batch jobs."""
