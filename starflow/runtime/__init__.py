"""What jobs need from the cluster: a session, shared scratch space, files and threads."""
