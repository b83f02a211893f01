"""What jobs need from the cluster: a session, shared scratch space, small files and threads."""
