"""Reports for sales management: trends, teams, collections and estimates."""
