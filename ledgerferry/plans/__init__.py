"""Multi-step workflows: migration, staging repair, publication and rollback."""
