"""The cleaning and loading jobs as restartable Structured Streaming queries."""
