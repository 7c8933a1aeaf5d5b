"""DataFrame operators shared by the analyses. Each handles heavily skewed keys."""
