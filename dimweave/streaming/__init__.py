"""Incremental and interval-scoped loads of the play log."""
