"""Multi-stage pipelines that persist their progress and can be resumed."""
