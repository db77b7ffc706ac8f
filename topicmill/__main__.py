from topicmill.cli import main

raise SystemExit(main())
