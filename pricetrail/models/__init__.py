"""Statistical price models. Fitted models are stored as tables and applied with joins."""
