"""DataFrame-to-DataFrame operators: duplicate flags, dictionary checks and scores."""
