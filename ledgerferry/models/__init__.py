"""Models fitted on the cluster: quote outcomes, ticket durations, load times, client segments."""
