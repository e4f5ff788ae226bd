"""Message-feed transforms (batch or streaming DataFrames) and checkpointed stream jobs."""
