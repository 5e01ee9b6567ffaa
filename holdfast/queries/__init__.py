"""Predefined queries over the warehouse tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` may be a
directory, ``catalog:<database>`` or any ``Warehouse``. Queries never modify their input: jobs that
write run in a sandbox under the shared checkpoint directory, using their own copy of the ledger.
For live runs, use ``holdfast.plans`` or the CLI.

Modules ending in ``_sql`` contain equivalent DuckDB SQL, used to cross-check the query results.
"""
