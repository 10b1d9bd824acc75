"""Table plans: staging, models, marts, page workloads, history and checks."""
