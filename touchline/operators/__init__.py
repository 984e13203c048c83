"""DataFrame-to-DataFrame operators of the match, player, file and topic jobs."""
