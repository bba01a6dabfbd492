"""Pure-Python, row-by-row reference implementation of the moderation rules, used to validate the Spark jobs."""

COMMANDS = ("approve", "unapprove", "isspam", "isham", "delete")
EDITABLE_COLUMNS = ("title", "body", "spam_score", "moderation_score")


def get_moderation_state(
    row: dict, spam_threshold: float = 10.0, moderation_threshold: float = 1.0
) -> str:
    if row["spam_score"] is not None and row["spam_score"] >= spam_threshold:
        return "spam"
    if (
        row["moderation_score"] is not None
        and row["moderation_score"] >= moderation_threshold
    ):
        return "approved"
    return "unapproved"


class VersionHistory:
    """A record's versions, keyed by version number. A flat (unversioned) record is modeled as a single version."""

    def __init__(
        self,
        versions: dict[int, dict],
        spam_threshold: float = 10.0,
        moderation_threshold: float = 1.0,
    ):
        self.versions = {version: dict(row) for version, row in versions.items()}
        self.spam_threshold = spam_threshold
        self.moderation_threshold = moderation_threshold

    def state(self, version: int | None) -> str | None:
        row = self.versions.get(version)
        return row and get_moderation_state(
            row, self.spam_threshold, self.moderation_threshold
        )

    def live(self) -> int | None:
        return max(
            (version for version in self.versions if self.state(version) == "approved"),
            default=None,
        )

    def command(self, view: str, command: str) -> str:
        if command not in COMMANDS:
            return "invalid_command"
        if not self.versions:
            return "not_found"
        latest_version = max(self.versions)
        latest_view = (
            "approved_if_latest"
            if self.state(latest_version) == "approved"
            else self.state(latest_version)
        )
        target_version = {
            "approved": self.live(),
            "any": latest_version,
            latest_view: latest_version,
        }.get(view)
        if target_version is None:
            return "state_mismatch"
        if command == "delete":
            del self.versions[target_version]
        else:
            self.versions[target_version] |= {
                "approve": {
                    "spam_score": 0.0,
                    "moderation_score": self.moderation_threshold,
                },
                "unapprove": {"moderation_score": 0.0},
                "isspam": {"spam_score": self.spam_threshold, "moderation_score": 0.0},
                "isham": {"spam_score": 0.0},
            }[command]
        return "applied"

    def edit(self, edit: dict) -> None:
        updates = {
            field: edit[field]
            for field in edit["set_fields"] or []
            if field in EDITABLE_COLUMNS
        }
        updates["last_edited"] = edit["ts"]
        if edit["action"] == "new_version":
            defaults = {
                "title": None,
                "body": None,
                "spam_score": 0.0,
                "moderation_score": 0.0,
                "created": edit["ts"],
            }
            latest_version = max(self.versions, default=0)
            self.versions[latest_version + 1] = (
                self.versions.get(latest_version, defaults)
                | updates
                | {"author_id": edit["author_id"]}
            )
        elif edit["action"] == "update" and edit["version"] in self.versions:
            self.versions[edit["version"]] |= updates
        elif edit["action"] == "delete_version":
            self.versions.pop(edit["version"], None)
        elif edit["action"] == "delete_all":
            self.versions.clear()
