"""Generic jobs for any table in a store: migrations and SQL reports."""
