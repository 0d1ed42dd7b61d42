"""DataFrame-to-DataFrame operators for the project, house and listing workloads."""
