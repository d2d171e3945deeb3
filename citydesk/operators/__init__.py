"""DataFrame operators: staging, measures, marts, profiles, checks and reports."""
