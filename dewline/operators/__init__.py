"""DataFrame transformations and the jobs that apply them to warehouse tables."""
